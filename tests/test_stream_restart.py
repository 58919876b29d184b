"""Streams cut into many micro-batches, stopped and restarted, end where one batch run
ends, and a replayed micro-batch is not counted twice."""

import os

import pytest

from reelstats.operators import stats, tags
from reelstats.operators.genres import genre_leaderboard
from reelstats.schemas import RATINGS
from reelstats.sources.read import read_table
from reelstats.streaming import core, folds
from tests.compare import rows_of


def split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, one folder per part, then move them into ``folder``
    one part at a time when asked."""
    staged = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        path = os.path.join(folder + "-parts", f"part{i}")
        piece.coalesce(1).write.parquet(path)
        staged.append(path)
    os.makedirs(folder, exist_ok=True)
    return staged


def release(staged, folder, upto):
    for i, path in enumerate(staged[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"p{i}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


@pytest.fixture()
def ratings(spark, sf001):
    return read_table(spark, sf001, "ratings")


def run_statistics(spark, store, folder, checkpoint, movies):
    source = core.table_stream(spark, folder, RATINGS, max_files_per_trigger=1)
    process = core.exactly_once(store, "stats", lambda b, _: folds.statistics(store, b, movies))
    core.run(source, process, checkpoint)


def test_ingest_stream_over_batches_and_restart(spark, scratch_dir, sf001):
    from reelstats.plans import reports
    from reelstats.schemas import LINES
    from reelstats.streaming.jobs import ingest_rejects, ingest_stream, ingested

    lines = read_table(spark, sf001, "rating_lines")
    folder = os.path.join(scratch_dir, "incoming")
    staged = split_into_files(lines, folder, 4)
    sink = os.path.join(scratch_dir, "ratings")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    release(staged, folder, 2)
    ingest_stream(core.table_stream(spark, folder, LINES, 1), "ratings", sink, checkpoint)
    release(staged, folder, 4)
    ingest_stream(core.table_stream(spark, folder, LINES, 1), "ratings", sink, checkpoint)
    assert rows_of(ingested(spark, sink, RATINGS)) == rows_of(reports.ingest_ratings(spark, sf001))
    assert ingest_rejects(spark, sink).count() == reports.rejected_lines(spark, sf001).filter("input = 'ratings'").count()
