"""Bounded samples of labelled rows, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """All ``rows``, or about ``limit`` of them if there are more, picked by a hash of their id.

    The same ids are picked each time, by a filter that every task applies to its own rows.
    """
    share = min(1.0, limit / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(id_col), F.lit(_STEPS)) < round(share * _STEPS))
