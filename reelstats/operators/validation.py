"""Data-quality checks on the catalogue, ratings and tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.schemas import MOVIE_COLUMNS


def orphans(rows: DataFrame, movies: DataFrame) -> DataFrame:
    """Rows whose mid names no movie (left anti join), unchanged with repeats kept.

    Both sides come straight from their shuffle, so adaptive execution can broadcast the ids
    when their measured size allows and otherwise split the partition of a popular movie.
    """
    return rows.join(movies.select("mid"), "mid", "left_anti").select(*rows.columns)


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Distinct catalogue mids with no ratings row. Rated mids are reduced to one row each
    before the anti join, so a popular movie never lands whole in one task."""
    rated = ratings.select("mid").distinct()
    return movies.select("mid").distinct().join(rated, "mid", "left_anti")


def duplicate_movie_ids(movies: DataFrame) -> DataFrame:
    """Mids stored in two or more rows, with row and distinct-version counts (all ten
    columns compared, nulls equal).

    Equal rows are counted before they are shuffled.
    """
    versions = (
        movies.groupBy(*MOVIE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    )
    per_mid = versions.groupBy("mid").agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_mid.filter(F.col("rows") >= 2)


def repeated_ratings(ratings: DataFrame) -> DataFrame:
    """(uid, mid) pairs rated two or more times, with the number of distinct
    (score, timestamp) versions (nulls equal, NaN equal to NaN).

    Equal rows are counted before they are shuffled, so a pair with very many copies does not
    land in one task.
    """
    versions = (
        ratings.groupBy("uid", "mid", "score", "timestamp")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    per_pair = versions.groupBy("uid", "mid").agg(
        F.sum("copies").cast("bigint").alias("ratings"), F.count(F.lit(1)).alias("versions")
    )
    return per_pair.filter(F.col("ratings") >= 2)
