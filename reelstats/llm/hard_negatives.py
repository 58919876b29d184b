"""Hard negatives: for each anchor and each of its best positives, near rows of another label.

A score is the inner product of two integer vectors. Anchors are scored against all rows block by
block, in two passes. The first finds each anchor's positives, whose scores bound the windows in
which negatives are wanted. The second sends on what those windows can use of each block.

Pairs are then shuffled by anchor and sorted by (anchor, falling score, id). A task streams through
them: a positive opens its window, and the negatives after it are handed out to the open windows, so
that no anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.groups import cut_lineage
from reelstats.llm.vectors import is_usable, to_matrix

ROWS = 8192  # rows of a block, and at most twice as many
ANCHORS = 4096  # anchors scored against a block by one task, so often are rows sent out
AT_ONCE = 256  # anchors whose scores are in memory at once
_PAIRS = "anchor_id long, score long, is_negative boolean, id long"


@dataclass(frozen=True)
class Windows:
    """Which negatives are wanted: the first ``negatives`` of each of the first ``positives``, with
    low * positive score <= 100 * negative score <= high * positive score."""

    positives: int = 5
    negatives: int = 10
    low: int = 30
    high: int = 90

    def holds(self, positive: np.ndarray | int, negative: np.ndarray | int) -> np.ndarray | bool:
        return (self.low * positive <= 100 * negative) & (100 * negative <= self.high * positive)


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products, exact as long as they fit a long."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if largest < 2.0**53:
        return (anchors @ rows.T).astype(np.int64)  # sums of whole numbers that doubles hold exactly
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _first(scores: np.ndarray, allowed: np.ndarray, many: int) -> np.ndarray:
    """Places of the ``many`` highest allowed scores, earlier places first among equals."""
    places = np.flatnonzero(allowed)
    if len(places) > many:
        least = np.partition(scores[places], len(places) - many)[len(places) - many]
        places = places[scores[places] >= least]
    return places[np.argsort(-scores[places], kind="stable")[:many]]


def _pairs_of_block(anchors: pa.Table, rows: pa.Table, windows: Windows, width: int) -> pa.Table:
    """Of one block of rows, the best positives of each anchor, or, where anchors come with their
    positives' scores, the best negatives of each window."""
    rows = rows.sort_by("id")
    ids, labels = (rows[name].to_numpy() for name in ("id", "label"))
    matrix = to_matrix(rows["vector"].combine_chunks(), width, np.float64)
    anchor_matrix = to_matrix(anchors["vector"].combine_chunks(), width, np.float64)
    anchor_ids, anchor_labels = (anchors[name].to_numpy() for name in ("id", "label"))
    opened = anchors["opened"].to_pylist() if "opened" in anchors.column_names else None
    found = []
    for start in range(0, len(anchor_ids), AT_ONCE):
        for number, scores in enumerate(_scores(anchor_matrix[start : start + AT_ONCE], matrix), start):
            same = labels == anchor_labels[number]
            if opened is None:
                places = _first(scores, same & (ids != anchor_ids[number]), windows.positives)
            else:
                wanted = [_first(scores, ~same & windows.holds(s, scores), windows.negatives) for s in set(opened[number])]
                places = np.unique(np.concatenate(wanted))
            found.append((np.full(len(places), anchor_ids[number]), scores[places], ids[places]))
    anchor, score, other = (np.concatenate(part) if found else np.array([], np.int64) for part in zip(*found or [((),) * 3]))
    return pa.table(
        {"anchor_id": anchor, "score": score, "is_negative": np.full(len(anchor), opened is not None), "id": other},
        schema=pa.schema([("anchor_id", pa.int64()), ("score", pa.int64()), ("is_negative", pa.bool_()), ("id", pa.int64())]),
    )


def _best_of_blocks(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], width: int, windows: Windows) -> DataFrame:
    """Every block of anchors meets every block of rows, each pair of blocks in a task of its own."""
    of_anchors, of_rows = blocks

    def block(column: str, many: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(many)).cast("int")

    def each(many: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(many - 1)))

    dealt_anchors = anchors.withColumn("a", block("id", of_anchors)).withColumn("r", each(of_rows))
    dealt_rows = rows.withColumn("r", block("id", of_rows)).withColumn("a", each(of_anchors))
    dealt_anchors = dealt_anchors.toDF(*dealt_anchors.columns)  # both sides come from the same rows
    pairs = dealt_anchors.groupBy("a", "r").cogroup(dealt_rows.groupBy("a", "r"))
    return pairs.applyInArrow(lambda left, right: _pairs_of_block(left, right, windows, width), _PAIRS)


def _hand_out(batches: Iterator[pd.DataFrame], windows: Windows) -> Iterator[pd.DataFrame]:
    """Sorted pairs to (anchor, positive, rank, negative): state is the open windows of one anchor."""
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    anchor, opened = None, []
    for batch in batches:
        rows = []
        for anchor_id, score, is_negative, other in zip(*(batch[name].to_list() for name in batch.columns)):
            if anchor_id != anchor:
                anchor, opened = anchor_id, []
            if not is_negative:
                opened.append([other, score, 0])
                continue
            for window in opened:
                positive_id, positive_score, given = window
                if given < windows.negatives and windows.holds(positive_score, score):
                    window[2] += 1
                    rows.append((anchor_id, positive_id, given + 1, other, positive_score, score))
        yield pd.DataFrame(rows, columns=columns)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "id",
    label_col: str = "label",
    vector_col: str = "vector",
    windows: Windows = Windows(),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), rank from 1.

    ``is_anchor`` is a condition on ``rows``; every row is a candidate for every anchor. Vectors hold
    whole numbers, as any numeric type; scores must fit a long. Higher scores come first, equal ones
    by smaller id. An anchor's positives are the first rows of its label, itself excluded; negatives
    have another label.

    Rows without id, label or vector, or with a null or non-finite entry, take no part. Of rows that
    repeat an id, the one with the smallest label, then vector, counts. A shorter vector counts as
    ending in zeros. Anchors without positives, and positives without negatives in their window, give
    no rows. Other columns are ignored.
    """
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_usable(F.col(vector_col)))
    vector = F.col(vector_col).cast("array<double>")
    row = F.min(F.struct(F.col(label_col).cast("long").alias("label"), vector.alias("vector"), is_anchor.alias("asks")))
    known = cut_lineage(usable.groupBy(F.col(id_col).cast("long").alias("id")).agg(row.alias("row")).select("id", "row.*"))
    sizes = known.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    blocks = 1 + sizes[1] // ANCHORS, 1 + sizes[0] // ROWS
    width = sizes[2] or 0
    anchors = known.where("asks").drop("asks")
    candidates = known.drop("asks")

    best = Window.partitionBy("anchor_id").orderBy(F.col("score").desc(), "id")
    positives = cut_lineage(
        _best_of_blocks(anchors, candidates, blocks, width, windows)
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= windows.positives)
        .drop("place")
    )
    opened = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("opened"))
    negatives = _best_of_blocks(anchors.join(opened, "id"), candidates, blocks, width, windows)
    in_order = (
        positives.union(negatives)
        .repartition("anchor_id")
        .sortWithinPartitions("anchor_id", F.col("score").desc(), "is_negative", "id")
    )
    return in_order.mapInPandas(
        lambda batches: _hand_out(batches, windows),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )
