"""Daily deliveries and forgotten users: results, laws, and what is left in storage."""

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelstats.operators import tags
from reelstats.plans import jobs, runs, upkeep
from reelstats.sources.lookup import lookup
from reelstats.sources.read import read_table
from tests.compare import assert_same, rows_of

DELIVERY = ("movie_updates", "rating_lines", "tag_lines")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [("daily_update_job", "DAILY_UPDATE_JOB_SQL"), ("forget_users_job", "FORGET_USERS_JOB_SQL")])
def test_job_matches_sql(spark, tables, request, job, sql):
    folder = request.getfixturevalue(tables)
    assert_same(getattr(runs, job)(spark, folder), folder, getattr(runs, sql))


def test_delivery_equals_a_full_recomputation_and_counts_once(spark, odd):
    store = runs._stored(spark, odd, "delivery-test")
    delivery = [read_table(spark, odd, name) for name in DELIVERY]
    first = rows_of(upkeep.daily_update(store, *delivery, delivery="monday"))
    movies, ratings, tag_rows = (store.read(name) for name in ("movies", "ratings", "tags"))
    assert rows_of(store.read(jobs.MOVIE_DOCUMENTS)) == rows_of(tags.movie_documents(movies, tag_rows))
    for key, table in (("mid", "ratings"), ("uid", "tags")):
        busiest = store.read(table).groupBy(key).count().orderBy("count", ascending=False).first()[0]
        copy = lookup(spark, store, f"{table}_by_{key}", [busiest])
        assert rows_of(copy) == rows_of(store.read(table).where(f"{key} = {busiest}"))

    kept = {name: rows_of(store.read(name)) for name in jobs.STATISTICS_TABLES}
    version = store.version()
    assert rows_of(upkeep.daily_update(store, *delivery, delivery="monday")) == first
    assert store.version() == version
    jobs.refresh_statistics(store, movies, ratings)
    assert {name: rows_of(store.read(name)) for name in jobs.STATISTICS_TABLES} == kept


def test_documents_with_tags_take_changes(spark, odd):
    store = jobs.new_store(spark, "changes-test")
    store.replace("tags", read_table(spark, odd, "tags"))
    jobs.publish_movie_documents(store, read_table(spark, odd, "movies"), store.read("tags"))
    updated = jobs.apply_movie_changes(store, read_table(spark, odd, "movie_updates"))
    changed = runs.movie_document_upsert(spark, odd)
    assert rows_of(updated) == rows_of(tags.movie_documents(changed, store.read("tags")))


def test_tasks_add_up_few_sums_at_once(spark, sf001, monkeypatch):
    monkeypatch.setattr(upkeep, "PARTS_AT_ONCE", 5000)
    ratings = read_table(spark, sf001, "ratings")
    store = jobs.new_store(spark, "sums-test")
    jobs.refresh_statistics(store, read_table(spark, sf001, "movies"), ratings)
    updated = upkeep._updated_month_parts(store, ratings)
    twice = jobs.movie_month_parts(ratings.unionByName(ratings))
    assert rows_of(updated) == rows_of(twice)
    sizes = [r["count"] for r in updated.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) <= 2 * 5000 and len(sizes) > 8
