"""Helpers for groups of any size: totals without a hot task, and lineage cuts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SALTS = 64


def with_group_totals(
    members: DataFrame,
    keys: list[str],
    spread_by: str,
    totals: dict[str, tuple[Column, Callable[[Column], Column]]],
) -> DataFrame:
    """``members`` with totals over the rows that share ``keys`` (never null).

    ``totals`` maps a new column to an aggregate and the function that combines partial
    results of it. Rows of one group are spread over ``SALTS`` parts by the hash of
    ``spread_by``, reduced there, and joined back part by part, so no task sees more than
    a 64th of a group's rows and the combining window sees 64 rows of a group at most.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(SALTS)).cast("int")
    spread = members.withColumn("_part", part)
    parts = spread.groupBy(*keys, "_part").agg(*[total.alias(name) for name, (total, _) in totals.items()])
    group = Window.partitionBy(*keys)
    combined = parts.select(
        *keys, "_part", *[combine(F.col(name)).over(group).alias(name) for name, (_, combine) in totals.items()]
    )
    return spread.join(combined, [*keys, "_part"]).drop("_part")


def with_plain_totals(members: DataFrame, key: str, totals: dict[str, Column]) -> DataFrame:
    """As ``with_group_totals``, for aggregates that Spark combines by itself before it shuffles.

    Counts, sums and extremes are such, distinct counts are not. The key is joined as a structure, for
    which Spark shuffles the totals once more: it splits a very frequent key over several tasks only
    where both sides of a join come straight from a shuffle. Rows without a key are left out.
    """
    summed = members.groupBy(F.col(key).alias("_key")).agg(*[total.alias(name) for name, total in totals.items()])
    same = F.struct(F.col(key).alias("key")) == F.struct(F.col("_key").alias("key"))
    return members.where(F.col(key).isNotNull()).join(summed, same).drop("_key")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the session share: the one in ``spark.checkpoint.dir``, or
    where that is unset, as in a local trial, one below the session's warehouse folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints").rstrip("/")


def cut_lineage(frame: DataFrame) -> DataFrame:
    """``frame`` written to the session's shared folder and read from there."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()
