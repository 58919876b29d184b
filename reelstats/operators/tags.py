"""User tag summaries.

Tags are compared exactly as stored: case, white space and Unicode form all count and the
empty tag is a value. Distinct ``(key, tag)`` pairs are formed first (a shuffle keyed by
both columns, so a heavily tagged movie is spread over many tasks), and only the distinct
tags then meet in their movie's or user's group. Sorting uses Spark's binary string order,
which is ascending Unicode code point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = "|"


def _distinct_tags(tags: DataFrame, key: str) -> DataFrame:
    return tags.filter(F.col("tag").isNotNull()).select(key, "tag").distinct()


def tag_summary(tags: DataFrame, key: str = "mid") -> DataFrame:
    """``(key, tags, n)``: the key's distinct tags sorted and joined with ``|`` (no escaping)."""
    grouped = _distinct_tags(tags, key).groupBy(key).agg(F.array_sort(F.collect_list("tag")).alias("all"))
    return grouped.select(
        key, F.concat_ws(SEPARATOR, "all").alias("tags"), F.size("all").cast("bigint").alias("n")
    )


def movie_tag_summary(tags: DataFrame) -> DataFrame:
    return tag_summary(tags, "mid").select("mid", "tags")


def user_tag_summary(tags: DataFrame) -> DataFrame:
    return tag_summary(tags, "uid").select("uid", "tags", "n")


def movies_with_tags(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Every movie row plus its tag summary (left join: null when untagged; tags of unknown
    movies drop out; the movie row count is unchanged)."""
    return movies.join(movie_tag_summary(tags), "mid", "left")


def tag_counts(tags: DataFrame) -> DataFrame:
    """Per distinct tag value: rows, distinct users and distinct movies.

    Each distinct count runs as two aggregation levels, (tag, user) then tag and
    (tag, movie) then tag, so a tag used by very many people is spread over tasks by its
    pairs and no row is duplicated; the two per-tag results join one row to one row.
    """
    used = tags.filter(F.col("tag").isNotNull())
    by_user = used.groupBy("tag", "uid").agg(F.count(F.lit(1)).alias("rows"))
    per_tag = by_user.groupBy("tag").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("uid").alias("users")
    )
    movies = used.select("tag", "mid").distinct().groupBy("tag").agg(F.count("mid").alias("movies"))
    return per_tag.join(movies, "tag").select("tag", "rows", "users", "movies")


def one_row_per_movie(movies: DataFrame) -> DataFrame:
    """One whole row per distinct mid; when a mid has several rows the smallest row (by
    column order) is kept, so reruns pick the same row."""
    cols = [c for c in movies.columns if c != "mid"]
    picked = movies.groupBy("mid").agg(F.min(F.struct(*cols)).alias("row"))
    return picked.select("mid", *[F.col("row")[c].alias(c) for c in cols])


def movie_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Movie documents keyed by mid: one row per distinct mid with its tag summary."""
    return one_row_per_movie(movies).join(movie_tag_summary(tags), "mid", "left")
