"""Top-k rows per group and overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group under a total order, numbered from 1.

    ``row_number() <= k`` lets Spark insert a group limit on both sides of the exchange,
    so each task forwards at most ``k`` rows per group and no group is sorted in full.
    With no partition columns the same applies to one global ranking.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else (
        Window.orderBy(*order_by)
    )
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= k)
