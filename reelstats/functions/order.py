"""Score ordering with NaN and null placed after every number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score_desc_nan_null_last(score: Column) -> list[Column]:
    """Sort keys: numbers descending, then NaN, then null.

    Spark sorts NaN above every number, so a plain descending sort would rank NaN first.
    """
    bucket = F.when(F.isnan(score), F.lit(1)).when(score.isNull(), F.lit(2)).otherwise(F.lit(0))
    return [bucket.asc(), score.desc()]
