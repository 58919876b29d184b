"""Exact duplicates by progressive refinement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.groups import cut_lineage, with_group_totals
from reelstats.llm.text import ascii_lower

PREFIX_CHARS = 256


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of equal texts, A-Z and a-z taken as equal: (id, keep_id, group_size, kept, text_hash).

    Texts are grouped by length; those that share one, by the hash of their first
    characters; and those that share that too, by the SHA-256 of the whole text. Of each
    group the row with the largest id is kept. ``text_hash`` is the SHA-256 (binary) of the
    lower-cased text, for every row.

    Each text is read once: length and both hashes come from the same scan, because a
    second look at the survivors alone would have to move all texts between machines.
    Later steps handle some fifty bytes a row, and only rows that still share their key.

    A null text counts as empty, and empty texts are copies of each other. Rows that repeat
    an id count one by one; all rows of the id that is kept stay. A row with a null id stays
    only if its whole group has null ids. Other columns are ignored.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    signs = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.length(text).alias("length"),
            F.xxhash64(F.left(text, F.lit(PREFIX_CHARS))).alias("prefix"),
            F.unhex(F.sha2(text, 256)).alias("text_hash"),
        )
    )
    count = (F.count(F.lit(1)), F.sum)
    candidates = signs
    for key in (["length"], ["length", "prefix"]):
        candidates = with_group_totals(candidates, key, "id", {"size": count}).where("size > 1").drop("size")
    groups = (
        with_group_totals(candidates, ["text_hash"], "id", {"size": count, "keep": (F.max("id"), F.max)})
        .where("size > 1")
        .select(F.col("id").alias("member"), F.col("text_hash").alias("member_hash"), "keep", "size")
        .distinct()
    )
    same_row = F.col("id").eqNullSafe(F.col("member")) & (F.col("text_hash") == F.col("member_hash"))
    keep_id = F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("keep"))
    return signs.join(groups, same_row, "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "text_hash",
    )
