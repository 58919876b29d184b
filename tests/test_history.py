"""Document versions, retention and people against SQL, and the laws that hold between them."""

import pytest
from pyspark.sql import functions as F

from reelstats.operators.history import document_versions
from reelstats.plans import reports, runs
from tests.compare import assert_same, duck, rows_of


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_document_history(spark, tables, request):
    folder = request.getfixturevalue(tables)
    found = reports.document_history(spark, folder)
    assert_same(found, folder, reports.DOCUMENT_HISTORY_SQL)

    current = found.where("next_seq IS NULL")
    written = runs.movie_document_upsert(spark, folder).join(current.select("mid"), "mid", "left_semi")
    assert rows_of(current.select(*written.columns)) == rows_of(written)


def test_versions_of_a_much_changed_document(spark):
    rows = [(1, seq, seq // 50, "x" if seq % 3 else None) for seq in range(0, 3000, 7)] + [(None, 4, 0, "x"), (2, 5, 0, "x")]
    changes = spark.createDataFrame(rows + rows[:9], "mid long, seq long, changed_at long, name string")
    found = document_versions(changes, ["name"]).where("mid = 1").orderBy("version").collect()
    seqs = list(range(0, 3000, 7))
    assert [(r.version, r.seq, r.next_seq) for r in found] == list(zip(range(1, 430), seqs, [*seqs[1:], None]))
    names = [row[3] for row in rows[:429]]
    assert [r.changed for r in found] == [None] + [["name"] if a != b else [] for a, b in zip(names, names[1:])]
    assert document_versions(changes.limit(0), ["name"]).count() == 0


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_user_retention(spark, tables, request):
    folder = request.getfixturevalue(tables)
    found = reports.user_retention(spark, folder)
    assert_same(found, folder, reports.USER_RETENTION_SQL)
    users = duck(folder, 'SELECT count(DISTINCT uid) FROM ratings WHERE "timestamp" IS NOT NULL')[1][0][0]
    assert found.where("months_later = 0").agg(F.sum("users")).first()[0] == users


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_people_stats(spark, tables, request):
    folder = request.getfixturevalue(tables)
    assert_same(reports.people_stats(spark, folder), folder, reports.PEOPLE_STATS_SQL)
