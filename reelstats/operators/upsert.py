"""Keyed upsert of whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(changes: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """The change with the greatest ``order`` value per key, whole (nulls included).

    ``max_by`` is a decomposable aggregate, so a key that changes very often is reduced
    map-side before the shuffle. Changes sharing a key and order value must be identical.
    """
    value_cols = [c for c in columns if c != key]
    latest = changes.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), F.col(order)).alias("doc"),
        F.max(order).alias(order),
    )
    return latest.select(key, *[F.col("doc")[c].alias(c) for c in value_cols], order)


def upsert(target: DataFrame, changes: DataFrame, key: str, order: str) -> DataFrame:
    """Apply keyed changes: per key the latest change replaces every target row with that
    key; other target rows stay as they are, repeats kept; new keys are inserted.

    Null keys must be removed from ``changes`` by the caller (see ``split_null_keys``).
    """
    columns = target.columns
    winners = latest_per_key(changes, key, order, columns)
    kept = target.join(winners.select(key), key, "left_anti")
    return kept.unionByName(winners.select(*columns))


def split_null_keys(changes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)``: rows with a key, and rows whose key is null."""
    return changes.filter(F.col(key).isNotNull()), changes.filter(F.col(key).isNull())
