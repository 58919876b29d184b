"""SQL-text statistics agree with the DataFrame operators; data-source helpers keep
schemas and keyed-document rules."""

import os

import pytest
from pyspark.sql import functions as F

from reelstats.operators import stats
from reelstats.plans.statements import statistics_by_sql
from reelstats.schemas import MOVIES, RATINGS
from reelstats.sources.connectors import one_document_per_key, read_source, write_documents, write_sink
from reelstats.sources.read import read_table
from tests.compare import rows_of


@pytest.mark.parametrize("zone", ["UTC", "Asia/Shanghai"])
def test_sql_text_matches_dataframes(spark, sf001, zone):
    ratings = read_table(spark, sf001, "ratings")
    by_sql = statistics_by_sql(spark, ratings, zone)
    assert rows_of(by_sql["rate_more_movies"]) == rows_of(stats.rate_more_movies(ratings))
    assert rows_of(by_sql["average_movies"]) == rows_of(stats.average_movies(ratings))
    assert rows_of(by_sql["rate_more_recently_movies"]) == rows_of(stats.rate_more_recently_movies(ratings, zone))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    ratings = read_table(spark, sf001, "ratings")
    reshuffled = ratings.repartition(13, "uid")
    assert rows_of(stats.movie_rating_stats(reshuffled)) == rows_of(stats.movie_rating_stats(ratings))


def test_source_round_trip_binds_schema(spark, sf001, scratch_dir):
    ratings = read_table(spark, sf001, "ratings").withColumn("_id", F.monotonically_increasing_id())
    path = os.path.join(scratch_dir, "ratings.json")
    write_sink(ratings, "json", path=path)
    back = read_source(spark, "json", schema=RATINGS, path=path)
    assert back.columns == RATINGS.names
    assert rows_of(back) == rows_of(read_table(spark, sf001, "ratings"))


def test_missing_column_fails(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "movies")
    write_sink(read_table(spark, sf001, "movies").drop("genres"), "parquet", path=path)
    with pytest.raises(ValueError, match="genres"):
        read_source(spark, "parquet", schema=MOVIES, path=path)


def test_keyed_documents(spark, odd, scratch_dir):
    movies = read_table(spark, odd, "movies")
    docs = one_document_per_key(movies, "mid")
    assert docs.count() == movies.select("mid").distinct().count()
    path = os.path.join(scratch_dir, "docs")
    write_documents(movies, "mid", "parquet", path=path, mode="overwrite")
    assert rows_of(spark.read.parquet(path)) == rows_of(docs)


def test_keyed_documents_by_change_order(spark, odd):
    updates = read_table(spark, odd, "movie_updates")
    docs = one_document_per_key(updates, "mid", order="seq")
    latest = updates.filter("mid is not null").groupBy("mid").agg(F.max("seq").alias("seq"))
    assert rows_of(docs.select("mid", "seq")) == rows_of(latest)
