"""Folding keyed partial sums into a stored table of totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def merge_by_key(
    stored: DataFrame, delta: DataFrame, keys: Sequence[str], sums: Sequence[Column]
) -> DataFrame:
    """Re-aggregate the stored rows whose key occurs in ``delta`` together with ``delta``
    using ``sums``; keep every other stored row as it is. Keys compare null-safely.

    Only the touched keys are shuffled: the untouched rows pass through an anti join
    against the batch's distinct keys, which adaptive execution broadcasts when small.
    """
    delta_keys = delta.select(*keys).distinct()
    cond = [stored[k].eqNullSafe(delta_keys[k]) for k in keys]
    untouched = stored.join(delta_keys, cond, "left_anti")
    touched = stored.join(delta_keys, cond, "left_semi")
    merged = touched.unionByName(delta).groupBy(*keys).agg(*sums)
    return untouched.unionByName(merged.select(*stored.columns))
