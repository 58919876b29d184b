"""Benchmark items inside documents: containment search with size-partitioned MinHash.

A short item is only similar to a piece of a long document, so each document is searched in
windows. Items are partitioned by size, each partition covering a factor of two, and for each
partition the document is cut into windows three times its lower size: any stretch as long as
an item then lies whole in some window and makes up a quarter of it at least. Minima of hash
values are mergeable, so one pass over the document gives the windows of every partition. An
item that shares a minimum with a window is a candidate, and is reported when the document
holds enough of its shingles.

Items with fewer words than a shingle are looked up among the document's runs of as many words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.shingles import distinct, factors, shingle_hashes, word_hashes

MINIMA = 32  # a whole item is a third of its window or more: two in a million share no minimum
SHINGLES_AT_ONCE = 2_000_000  # of items, held by every worker: some 16 MB
PIECE = 1 << 14  # shingles of a document hashed at once

_FACTORS = factors(MINIMA, np.uint32)
_SEEN = 1 << 18  # places of a table that rules out most minima at once


class ItemIndex:
    """Shingle sets of items and their minima, by size partition; items shorter than a shingle by length."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], lengths: list[int], words: int):
        self.ids, self.sets = ids, sets
        length = np.array(lengths, dtype=np.int64)  # words of an item's shingles
        self.short = {}
        for n in np.unique(length[length < words]).tolist():
            items = np.flatnonzero(length == n)
            values = np.concatenate([sets[i] for i in items])
            order = np.argsort(values, kind="stable")
            self.short[n] = (values[order], items[order])
        level = np.array([int(np.log2(len(x))) for x in sets], dtype=np.int64)
        self.levels = {}
        for k in np.unique(level[length >= words]).tolist():
            items = np.flatnonzero((level == k) & (length >= words))
            values = np.concatenate([_block_minima(sets[i], len(sets[i]))[0] for i in items])
            order = np.argsort(values, kind="stable")
            seen = np.zeros(_SEEN, dtype=bool)
            seen[values & np.uint32(_SEEN - 1)] = True
            self.levels[k] = (seen, values[order], np.repeat(items, MINIMA)[order])

    def short_items(self, hashes: np.ndarray) -> list[int]:
        """Items shorter than a shingle that are a run of the words with these ``hashes``."""
        found = []
        for length, (values, items) in self.short.items():
            if len(hashes) >= length:
                runs = distinct(shingle_hashes(hashes, length))
                low, high = np.searchsorted(values, runs, "left"), np.searchsorted(values, runs, "right")
                held = low < high
                found += [item for a, b in zip(low[held], high[held]) for item in items[a:b].tolist()]
        return found

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Items that share a minimum with a window of ``shingles`` (in text order)."""
        found = []
        if not self.levels:
            return np.array([], dtype=np.int64)
        first = min(self.levels)
        blocks = _block_minima(shingles, 1 << first)
        for k in range(first, max(self.levels) + 1):
            if k in self.levels:
                seen, values, items = self.levels[k]
                windows = blocks
                for shift in (1, 2):
                    if len(blocks) > shift:
                        windows = np.minimum(windows[:-1], blocks[shift:])
                minima = windows[seen[windows & np.uint32(_SEEN - 1)]]
                low, high = np.searchsorted(values, minima, "left"), np.searchsorted(values, minima, "right")
                found += [items[a:b] for a, b in zip(low, high) if a < b]
            if len(blocks) % 2:
                blocks = np.concatenate([blocks, blocks[-1:]])
            blocks = np.minimum(blocks[::2], blocks[1::2])
        return np.unique(np.concatenate(found)) if found else np.array([], dtype=np.int64)


def _block_minima(shingles: np.ndarray, size: int) -> np.ndarray:
    """A row of minima for every ``size`` shingles."""
    shingles = (shingles >> np.uint64(32)).astype(np.uint32)
    rows = []
    step = max(1, PIECE // size) * size
    for start in range(0, len(shingles), step):
        piece = shingles[start : start + step]
        padded = np.concatenate([piece, np.repeat(piece[-1:], -len(piece) % size)])
        least = padded[::size, None] * _FACTORS
        for i in range(1, size):
            np.minimum(least, padded[i::size, None] * _FACTORS, out=least)
        rows.append(least)
    return np.concatenate(rows)


def _search(batches: Iterator[pd.DataFrame], index: ItemIndex, words: int, percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc"], batch["text"]):
            hashes = word_hashes(text)
            rows += [(doc, index.ids[item], 1, 1) for item in index.short_items(hashes)]
            if len(hashes) < words:
                continue
            shingles = shingle_hashes(hashes, words)
            candidates = index.candidates(shingles)
            if len(candidates):
                own = distinct(shingles)
                for item in candidates.tolist():
                    size = len(index.sets[item])
                    shared = len(np.intersect1d(own, index.sets[item], assume_unique=True))
                    if 100 * shared >= percent * size:
                        rows.append((doc, index.ids[item], shared, size))
        yield pd.DataFrame(rows, columns=["doc", "item", "shared", "size"])


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Items found in documents: (id, item_id, n_shared, n_shingles), one row for each find.

    An item is found in a document that holds at least ``percent`` hundredths of the item's
    ``n_shingles`` distinct shingles of ``words`` words, ``n_shared`` being those it holds.

    Documents are read as often as the items fill ``SHINGLES_AT_ONCE``; they are never moved.
    An item of fewer words is one shingle, found in a document that has those words in a row. Null
    or blank texts find nothing and are not found. Rows that repeat a document are searched each;
    items equal in id and text count once. Ids are integers and may be null; other columns are
    ignored.
    """

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes = [word_hashes(text) for text in batch["text"]]
            sets = [distinct(shingle_hashes(x, words)).tobytes() for x in hashes]
            yield pd.DataFrame({"item": batch["item"], "shingles": sets, "length": [min(len(x), words) for x in hashes]})

    sets = (
        items.select(F.col(item_id_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
        .distinct()
        .mapInPandas(shingles, "item long, shingles binary, length int")
        .where(F.length("shingles") > 0)
    )
    total = sets.agg(F.coalesce(F.sum(F.length("shingles")), F.lit(0))).first()[0] // 8
    rounds = -(-total // SHINGLES_AT_ONCE)
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    schema = "doc long, item long, shared long, size long"
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(rounds):
        part = sets.where(F.pmod(F.xxhash64("shingles"), F.lit(rounds)) == k).collect()
        if part:
            sets_of_part = [np.frombuffer(row["shingles"], np.uint64) for row in part]
            index = ItemIndex([row["item"] for row in part], sets_of_part, [row["length"] for row in part], words)
            held = docs.sparkSession.sparkContext.broadcast(index)
            matches = rows.mapInPandas(lambda batches, held=held: _search(batches, held.value, words, percent), schema)
            found = found.union(matches)
    return found.toDF(id_col, item_id_col, "n_shared", "n_shingles")
