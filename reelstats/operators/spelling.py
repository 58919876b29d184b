"""Spellings of one tag, and the one that most people use."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Unicode's White_Space characters
_WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded(tag: str) -> str:
    """What all spellings of a tag have in common: no case, no width or style of letters, single spaces."""
    text = unicodedata.normalize("NFKC", unicodedata.normalize("NFKC", tag).casefold())
    return _WHITE_SPACE.sub(" ", text).strip(" ")


def common_spellings(tags: DataFrame) -> DataFrame:
    """(tag, kept, rows) for every distinct tag: the most used spelling, the first in code point order on ties.

    Only distinct tags, already counted, are folded, since Spark has no function for it.
    """

    @F.pandas_udf("string")
    def fold(values: pd.Series) -> pd.Series:
        return values.map(folded)

    counted = tags.where("tag IS NOT NULL").groupBy("tag").agg(F.count(F.lit(1)).alias("rows"))
    spelt = counted.withColumn("key", fold("tag"))
    kept = spelt.groupBy("key").agg(F.min(F.struct((-F.col("rows")).alias("order"), "tag")).alias("first"))
    return spelt.join(kept, "key").select("tag", F.col("first.tag").alias("kept"), "rows")


def respell(tags: DataFrame, spellings: DataFrame) -> DataFrame:
    """All rows of ``tags``, repeats and nulls included, with the kept spellings."""
    changed = spellings.where("tag <> kept").select("tag", "kept")
    return tags.join(changed, "tag", "left").withColumn("tag", F.coalesce("kept", "tag")).select(*tags.columns)
