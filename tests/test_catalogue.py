"""Searches, tag spellings and load previews: results, laws and odd rows."""

from collections import Counter

import pytest

from reelstats.operators import tags
from reelstats.operators.spelling import folded
from reelstats.plans import catalogue, jobs, runs
from reelstats.sources.lookup import lookup
from reelstats.sources.read import read_table
from tests.compare import assert_same, rows_of


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [("movie_search_job", "MOVIE_SEARCH_JOB_SQL"), ("load_preview_job", "LOAD_PREVIEW_JOB_SQL")])
def test_job_matches_sql(spark, tables, request, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(getattr(runs, job)(spark, folder), folder, getattr(runs, sql))


def test_spellings_of_one_tag():
    assert folded("Heist") == folded(" heist　") == folded("ＨＥＩＳＴ") and folded("straße") == folded("STRASSE")
    assert folded("café") != folded("cafe") and folded("") == folded(" \t") == ""


def test_tag_cleanup_reaches_all_that_is_made_from_tags(spark, odd):
    store = jobs.new_store(spark, "cleanup-test")
    before = read_table(spark, odd, "tags")
    store.replace_all({"movies": read_table(spark, odd, "movies"), "tags": before})
    found = {r.tag: (r.kept, r.rows) for r in catalogue.clean_up_tags(store).collect()}

    counts = Counter(r.tag for r in before.collect() if r.tag is not None)
    best = {}
    for tag in sorted(counts, key=lambda tag: (-counts[tag], tag)):
        best.setdefault(folded(tag), tag)
    assert found == {tag: (best[folded(tag)], n) for tag, n in counts.items()}

    after = store.read("tags")
    expected = Counter((r.uid, r.mid, best.get(folded(r.tag or ""), r.tag) if r.tag is not None else None) for r in before.collect())
    assert Counter((r.uid, r.mid, r.tag) for r in after.collect()) == expected
    assert rows_of(store.read(jobs.MOVIE_DOCUMENTS)) == rows_of(tags.movie_documents(store.read("movies"), after))
    assert rows_of(lookup(spark, store, "tags_by_mid", [7])) == rows_of(after.where("mid = 7"))
    assert catalogue.clean_up_tags(store).where("tag <> kept").isEmpty()


def test_preview_after_the_load_shows_no_change(spark, odd):
    store = jobs.new_store(spark, "preview-test")
    lines = [read_table(spark, odd, name) for name in ("movie_lines", "rating_lines", "tag_lines")]
    jobs.load(store, *lines)
    changes, rejects = catalogue.preview_load(*[store.read(name) for name in ("movies", "ratings", "tags")], *lines)
    assert changes.where("removed + added > 0").isEmpty() and not changes.isEmpty()
    assert rows_of(rejects) == rows_of(store.read(jobs.REJECTED_LINES))


def test_search_without_known_words(spark):
    store = jobs.new_store(spark, "search-test")
    movies = spark.createDataFrame([(1, "A b", None), (2, None, "")], "mid long, name string, describe string")
    for name in ("timelong", "issue", "shoot", "language", "genres", "actors", "directors"):
        movies = movies.selectExpr("*", f"CAST(NULL AS STRING) AS {name}")
    no_tags = spark.createDataFrame([], "uid long, mid long, tag string, timestamp int")
    catalogue.publish_searchable_documents(store, movies, no_tags)
    assert [(r.search, r.mid) for r in catalogue.search_movies(store, ["B b", "zzz", "", "!"]).collect()] == [("B b", 1)]
    assert store.read(catalogue.INDEX_FACTS).first().documents == 2
    assert catalogue.search_movies(store, ["!"]).isEmpty()
