"""Approximate distinct counts and medians with mergeable sketches.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which stay exact-sized
lists for small groups and grow to a fixed-size register array for large ones; partial
sketches are merged across tasks, so no group's values are ever gathered in one place.
Medians use Spark's Greenwald-Khanna quantile summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.time import year_month


def _estimate(sketch: str):
    return F.greatest(F.round(F.hll_sketch_estimate(sketch)), F.lit(1)).cast("bigint")


def approx_distinct_raters(ratings: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct raters per movie (about 1.6% standard error at ``lg_k=12``)."""
    sketches = ratings.groupBy("mid").agg(F.hll_sketch_agg("uid", lg_k).alias("sketch"))
    return sketches.select("mid", _estimate("sketch").alias("raters"))


def approx_monthly_active_users(ratings: DataFrame, lg_k: int = 14, zone: str = "UTC") -> DataFrame:
    """Estimated distinct users rating in each calendar month (about 0.8% error at 14)."""
    monthly = ratings.filter(F.col("timestamp").isNotNull()).select(
        "uid", year_month(F.col("timestamp"), zone).alias("yearmonth")
    )
    sketches = monthly.groupBy("yearmonth").agg(F.hll_sketch_agg("uid", lg_k).alias("sketch"))
    return sketches.select("yearmonth", _estimate("sketch").alias("users"))


def approx_median_score(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate lower median of each movie's non-null, non-NaN scores.

    With relative error ``1/accuracy`` the returned value's rank is within ``n/accuracy``
    of ``ceil(n/2)``: exact for groups of up to ``accuracy`` scores and within 0.1% of n
    above that, while each group's summary stays bounded by about ``accuracy`` entries
    times a logarithmic factor, however many ratings a popular movie has.
    """
    considered = ratings.filter(F.col("score").isNotNull() & ~F.isnan("score"))
    return considered.groupBy("mid").agg(
        F.percentile_approx("score", 0.5, accuracy).alias("median")
    )
