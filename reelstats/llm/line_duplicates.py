"""Lines that many documents share, removed from all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.groups import with_group_totals
from reelstats.llm.text import SPACE, ascii_lower


def _line_keys(text: Column) -> Column:
    """The lines of ``text`` as compared: A-Z lower-cased, white space at both ends off."""
    return F.transform(F.split(ascii_lower(text), "\n", -1), lambda line: F.btrim(line, F.lit(SPACE)))


def drop_common_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = 10, min_chars: int = 1
) -> DataFrame:
    """``docs`` without the lines found in ``min_docs`` documents or more: (id, text, n_lines, n_dropped).

    Lines are compared by ``_line_keys``; keys shorter than ``min_chars`` are always kept.
    Each line becomes a row of (document, position, hash of its key); documents are counted
    per hash; and the positions of frequent lines go back to their document, which is put
    together from the others. Only hashes and positions of lines are regrouped, and a line
    found in most documents is counted in parts.

    A null text is one empty line. Rows with the same id and the same text count as one
    document; rows with the same id and different texts are treated apart. When every line
    goes, the text is empty. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    doc = F.struct("id", F.xxhash64("text").alias("version"))
    lines = (
        rows.select(doc.alias("doc"), F.posexplode(_line_keys(F.col("text"))).alias("position", "line"))
        .where(F.length("line") >= max(1, min_chars))
        .select("doc", "position", F.unhex(F.md5("line")).alias("line"))
    )
    common = (
        with_group_totals(lines, ["line"], "doc", {"docs": (F.count_distinct("doc"), F.sum)})
        .where(F.col("docs") >= min_docs)
        .groupBy("doc")
        .agg(F.collect_set("position").alias("dropped"))
        .select("dropped", F.col("doc.id").alias("in_id"), F.col("doc.version").alias("in_version"))
    )
    same_doc = F.col("id").eqNullSafe(F.col("in_id")) & (F.xxhash64("text") == F.col("in_version"))
    all_lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped")
    joined = F.array_join(F.transform(kept, lambda position: F.get("lines", position)), "\n")
    return (
        rows.join(common, same_doc, "left")
        .withColumn("lines", all_lines)
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("dropped").isNull(), F.col("text")).otherwise(joined).alias(text_col),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
