"""Rating statistics: counts, averages and monthly counts per movie, per user and per month.

Every aggregate here is decomposable, so Spark combines rows map-side before the shuffle:
a movie holding a large share of all ratings still sends one partial row per task.
Averages use ``avg`` over doubles: nulls are skipped, a NaN makes the mean NaN, and a movie
whose scores are all null gets null.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.order import score_desc_nan_null_last
from reelstats.functions.time import year_month
from reelstats.operators.topk import top_k


def score_sums(ratings: DataFrame, keys: Sequence[str], rows: str = "cnt") -> DataFrame:
    """Per key: rows, sum of non-null scores (null when there are none) and their number.

    These sums combine by addition, so totals of any split of the rows add up to the totals
    of the whole, and ``mean_of_sums`` of them is the plain mean of the scores: a NaN
    propagates through the sum, and a group without a non-null score has no mean.
    """
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows),
        F.sum("score").alias("total"),
        F.count("score").alias("scored"),
    )


def mean_of_sums(total: str = "total", scored: str = "scored") -> Column:
    return F.when(F.col(scored) > 0, F.col(total) / F.col(scored))


def rate_more_movies(ratings: DataFrame) -> DataFrame:
    """Ratings per movie: every row counts, repeats and null scores included."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("cnt"))


def average_movies(ratings: DataFrame) -> DataFrame:
    """Plain mean score per movie, unrounded, with no minimum count."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def movie_count_and_average(ratings: DataFrame) -> DataFrame:
    """``(mid, cnt, avg)`` in one aggregation, shared by the count, average and leaderboard
    results so that ratings are scanned and shuffled once for all three."""
    return ratings.groupBy("mid").agg(
        F.count(F.lit(1)).alias("cnt"), F.avg("score").alias("avg")
    )


def rating_year_month(ratings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each rating as ``(mid, score, yearmonth)``, months taken in ``zone``."""
    return ratings.select("mid", "score", year_month(F.col("timestamp"), zone).alias("yearmonth"))


def rate_more_recently_movies(ratings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Ratings per movie and calendar month over all history; null times form a null month."""
    return (
        ratings.select("mid", year_month(F.col("timestamp"), zone).alias("yearmonth"))
        .groupBy("mid", "yearmonth")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("mid", "count", "yearmonth")
    )


def _count_distinct_and_mean(ratings: DataFrame, key: str, other: str, distinct_name: str) -> DataFrame:
    """Per ``key``: rows, distinct ``other`` values and mean score, in two aggregation levels.

    Rows are first reduced to one row per (key, other) pair with partial sums, then summed
    per key, where the number of pairs is the distinct count. Unlike a ``count_distinct``
    next to other aggregates, nothing duplicates the input rows, and a very frequent key is
    spread over many tasks by its pairs before the small second shuffle.
    """
    pairs = score_sums(ratings, [key, other])
    per_key = pairs.groupBy(key).agg(
        F.sum("cnt").cast("bigint").alias("cnt"),
        F.count(other).alias(distinct_name),
        F.sum("total").alias("total"),
        F.sum("scored").alias("scored"),
    )
    return per_key.select(key, "cnt", distinct_name, mean_of_sums().alias("avg"))


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: rows, distinct raters and mean score."""
    return _count_distinct_and_mean(ratings, "mid", "uid", "raters")


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies and mean score given."""
    return _count_distinct_and_mean(ratings, "uid", "mid", "movies")


def most_rated_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with most ratings, ties by ascending mid."""
    counts = rate_more_movies(ratings)
    ranked = top_k(counts, [], [F.col("cnt").desc(), F.col("mid").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "mid", "cnt")


def best_rated_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the highest mean score; NaN then null last, ties by mid."""
    avgs = average_movies(ratings)
    ranked = top_k(avgs, [], score_desc_nan_null_last(F.col("avg")) + [F.col("mid").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "mid", "avg")


def monthly_top_movies(ratings: DataFrame, k: int = 10, zone: str = "UTC") -> DataFrame:
    """The ``k`` most rated movies of each calendar month; rows without a time are left out."""
    monthly = (
        ratings.filter(F.col("timestamp").isNotNull())
        .select("mid", year_month(F.col("timestamp"), zone).alias("yearmonth"))
        .groupBy("yearmonth", "mid")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    ranked = top_k(monthly, ["yearmonth"], [F.col("count").desc(), F.col("mid").asc()], k)
    return ranked.select("yearmonth", F.col("rank").cast("int"), "mid", "count")


def month_bounds(last_month: int, months: int, zone: str = "UTC") -> tuple[int, int]:
    """Epoch seconds ``[start, end)`` covering ``months`` calendar months ending with
    ``last_month`` (given as ``yyyyMM``) in ``zone``."""
    tz = ZoneInfo(zone)
    year, month = divmod(last_month, 100)
    index = year * 12 + (month - 1)
    first = index - (months - 1)
    start = dt.datetime(first // 12, first % 12 + 1, 1, tzinfo=tz)
    after = index + 1
    end = dt.datetime(after // 12, after % 12 + 1, 1, tzinfo=tz)
    return int(start.timestamp()), int(end.timestamp())


def recent_most_rated_movies(
    ratings: DataFrame, last_month: int = 201809, months: int = 6, k: int = 10, zone: str = "UTC"
) -> DataFrame:
    """The ``k`` most rated movies over a trailing window of calendar months.

    The window becomes a range on the raw time column, so Parquet row groups outside it
    are skipped at the scan.
    """
    start, end = month_bounds(last_month, months, zone)
    ts = F.col("timestamp")
    window = ratings.filter((ts >= F.lit(start)) & (ts < F.lit(end)))
    counts = window.groupBy("mid").agg(F.count(F.lit(1)).alias("cnt"))
    ranked = top_k(counts, [], [F.col("cnt").desc(), F.col("mid").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "mid", "cnt")


def monthly_active_users(ratings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Exact distinct users rating in each calendar month; rows without a time are left out.

    Users are reduced to distinct (month, user) pairs before they are counted per month.
    """
    pairs = (
        ratings.filter(F.col("timestamp").isNotNull())
        .select(year_month(F.col("timestamp"), zone).alias("yearmonth"), "uid")
        .distinct()
    )
    return pairs.groupBy("yearmonth").agg(F.count(F.lit(1)).alias("users"))


def score_distribution(ratings: DataFrame) -> DataFrame:
    """Per movie and score value: how many ratings gave it (null and NaN scores are values
    of their own)."""
    return ratings.groupBy("mid", "score").agg(F.count(F.lit(1)).alias("ratings"))


def movie_rating_span(ratings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per movie: first and last rating time and the number of calendar months with a
    rating (rows without a time are left out). Reduced per (movie, month) first, so the
    month count needs no row expansion."""
    timed = ratings.filter(F.col("timestamp").isNotNull())
    per_month = timed.groupBy("mid", year_month(F.col("timestamp"), zone).alias("yearmonth")).agg(
        F.min("timestamp").alias("first_rated"), F.max("timestamp").alias("last_rated")
    )
    return per_month.groupBy("mid").agg(
        F.min("first_rated").alias("first_rated"),
        F.max("last_rated").alias("last_rated"),
        F.count(F.lit(1)).alias("months"),
    )
