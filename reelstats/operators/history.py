"""Versions of keyed documents, and who came back after a first visit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.time import year_month

SPANS = 64  # parts of the range of change numbers that a much-changed document is spread over


def document_versions(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every version of each document in ``changes`` (mid, seq, ...), numbered by rising ``seq``.

    ``next_seq`` is the change that replaced a version, null for the current one. ``changed`` lists
    those of ``columns`` whose value differs from the version before, null for the first version.
    Changes without a mid belong to no document; rows that share a ``seq`` are one change.

    A version is compared with its neighbours inside a span of change numbers, and at a span's ends
    with the neighbouring spans' last and first versions, so no task needs all changes of a document.
    """
    known = changes.where(F.col("mid").isNotNull()).dropDuplicates(["seq"])
    low, high = known.agg(F.min("seq"), F.max("seq")).first()
    width = ((high or 0) - (low or 0)) // SPANS + 1
    versions = known.withColumn("_span", F.expr(f"(seq - {low or 0}L) div {width}L")).withColumn("_doc", F.struct(*columns))

    in_span = Window.partitionBy("mid", "_span").orderBy("seq")
    spans = Window.partitionBy("mid").orderBy("_span")
    edges = (
        versions.groupBy("mid", "_span")
        .agg(F.count(F.lit(1)).alias("_many"), F.max_by("_doc", "seq").alias("_last"), F.min("seq").alias("_first"))
        .select(
            "mid",
            "_span",
            F.coalesce(F.sum("_many").over(spans.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            F.lag("_last").over(spans).alias("_earlier"),
            F.lead("_first").over(spans).alias("_later"),
        )
    )
    placed = versions.join(edges, ["mid", "_span"]).select(
        "*",
        (F.col("_before") + F.row_number().over(in_span)).cast("int").alias("version"),
        F.coalesce(F.lead("seq").over(in_span), "_later").alias("next_seq"),
        F.coalesce(F.lag("_doc").over(in_span), "_earlier").alias("_previous"),
    )
    differing = [F.when(~F.col("_previous")[c].eqNullSafe(F.col(c)), F.lit(c)) for c in columns]
    changed = F.when(F.col("version") > 1, F.array_compact(F.array(*differing)))
    return placed.select("mid", "version", "seq", "next_seq", "changed_at", changed.alias("changed"), *columns)


def user_retention(ratings: DataFrame, zone: str = "UTC") -> DataFrame:
    """(cohort, months_later, users): how many users who first rated in the month ``cohort`` rated
    again so many calendar months later; 0 is the cohort itself. Rows without a time don't count.

    A user's months are gathered as a set, of which each task sends one a user.
    """
    month = year_month(F.col("timestamp"), zone)
    months = ratings.where(F.col("timestamp").isNotNull()).groupBy("uid").agg(F.collect_set(month).alias("months"))
    seen = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))

    def number(column: str):
        return F.floor(F.col(column) / 100) * 12 + F.col(column) % 100

    later = (number("month") - number("cohort")).cast("int")
    return seen.groupBy("cohort", later.alias("months_later")).agg(F.count(F.lit(1)).alias("users"))
