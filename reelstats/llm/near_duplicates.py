"""Near-duplicate documents: SetSketch registers, banding, joint estimation, exact check.

Each document becomes its set of word shingles and a SetSketch of that set: per register the
smallest of its elements' hash values, on an exponential scale. Sketches of similar sets agree
in many registers, so documents that agree in all registers of some band are compared:

1. Documents with equal sets are one class, spoken for by the smallest id.
2. In every bucket (band and its registers), all members are checked against the smallest one.
   That alone joins up a large group of near copies, at one comparison a member.
3. Members not linked to the smallest one are compared with all others of their bucket, in cells
   of two blocks spread over the cluster: sketches first, then the full sets of those members whose
   sketches allow a link. So links that bypass the smallest member are found as well.
4. Links, all confirmed on full shingle sets, are followed to connected components.

Pairs are only looked at inside a task. What a task returns is a spanning forest of the links it
found, never more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.components import connected_components
from reelstats.llm.groups import cut_lineage, with_plain_totals
from reelstats.llm.shingles import factors, mix, shingle_set

REGISTERS = 128
BANDS = 32
BASE = 1.001  # ratio between neighbouring register values
RATE = 20.0  # of the exponential distribution; keeps registers of small sets above 0
BLOCK = 512  # members of a bucket that one task compares with as many others
SURE = 12.5  # log-likelihood by which a sketch must speak against a link: five standard errors

_FACTORS = factors(REGISTERS, np.uint32)
_BAND_SEEDS = factors(BANDS)
_SKETCH = "id long, n_shingles long, set_key binary, registers binary, bands array<long>"


def set_sketch(shingles: np.ndarray) -> np.ndarray:
    """Register values of a set; those of a union are the larger ones of its parts."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(hashes), 512):
        part = hashes[None, start : start + 512] * _FACTORS[:, None]
        least = np.minimum(least, part.min(axis=1))
    minima = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(minima) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _sketches(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["id"], batch["text"]):
            shingles = shingle_set(text, size)
            if len(shingles) == 0:
                rows.append((doc, 0, None, None, None))
                continue
            registers = set_sketch(shingles)
            bands = mix(registers.view(np.uint64) + _BAND_SEEDS).view(np.int64)  # four registers a band
            rows.append((doc, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), registers.tobytes(), bands))
        yield pd.DataFrame(rows, columns=["id", "n_shingles", "set_key", "registers", "bands"])


def may_be_linked(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether pairs of sketches (rows of ``a`` and ``b``) leave a similarity of ``percent`` possible.

    The number of registers where a set's value is above, below or equal to the other's has a
    known likelihood at each similarity, given both set sizes. A pair is ruled out when the
    likelihood at ``percent`` is far below the best one, and the best lies lower.
    """
    goal = percent / 100
    possible = np.minimum(size_a, size_b) >= goal * np.maximum(size_a, size_b)
    grid = np.append(np.linspace(0, goal, 24), np.linspace(goal, 1, 8)[1:])
    above = (a > b).sum(axis=1)[:, None]
    below = (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    more, less = chance(share - (1 - share) * grid), chance((1 - share) - share * grid)
    same = np.maximum(1 - more - less, 1e-12)
    likelihood = above * np.log(more) + below * np.log(less) + (a.shape[1] - above - below) * np.log(same)
    best = likelihood.argmax(axis=1)
    return possible & ((best >= 23) | (likelihood[:, 23] >= likelihood.max(axis=1) - SURE))


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches of sorted rows, cut anew so that no ``cell`` spans two of them."""
    rest = None
    for batch in batches:
        if len(batch) == 0:
            continue
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rest["cell"].to_numpy() == rest["cell"].iloc[-1]
        if not last.all():
            yield rest[~last].reset_index(drop=True)
            rest = rest[last].reset_index(drop=True)
    if rest is not None:
        yield rest


def _open_pairs(rows: pd.DataFrame, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs in the same cell that may be linked and are not known to be joined.

    In a cell of two blocks, a pair has a member of each.
    """
    cell, joined = rows["cell"].to_numpy(), rows["joined"].to_numpy()
    mixed, block = rows["mixed"].to_numpy(), rows["block"].to_numpy()
    size = rows["n_shingles"].to_numpy().astype(np.float64)
    registers = np.stack([np.frombuffer(x, dtype=np.uint16) for x in rows["registers"]])
    for apart in range(1, len(rows)):
        i = np.flatnonzero(cell[apart:] == cell[:-apart])
        if len(i) == 0:
            return
        j = i + apart
        wanted = (joined[i] != joined[j]) & (~mixed[i] | (block[i] != block[j]))
        i, j = i[wanted], j[wanted]
        close = may_be_linked(registers[i], registers[j], size[i], size[j], percent)
        if close.any():
            yield i[close], j[close]


class _Forest:
    """Sets of keys that links have joined."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, key: int) -> int:
        parent = self.parent
        while (above := parent.get(key, key)) != key:
            parent[key] = parent.get(above, above)
            key = above
        return key

    def join(self, a: int, b: int) -> None:
        self.parent[self.root(a)] = self.root(b)


def _possible_members(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Members of cells that may be linked to another one there.

    Two members that agree in an earlier band meet there, and need not meet here again.
    """
    for rows in _whole_groups(batches):
        bands = np.stack(rows["bands"].to_list())
        band = (bands == rows["bucket"].to_numpy()[:, None]).argmax(axis=1)
        may_be = np.zeros(len(rows), dtype=bool)
        for left, right in _open_pairs(rows, percent):
            first = (bands[left] == bands[right]).argmax(axis=1) == band[left]
            may_be[left[first]] = may_be[right[first]] = True
        yield rows.loc[may_be, ["cell", "id", "joined", "block", "mixed"]]


def _links_in_cells(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links confirmed on full sets, less those between members already joined."""
    for rows in _whole_groups(batches):
        ids, forest, links = rows["id"].to_list(), _Forest(), []
        sets = [np.frombuffer(x, dtype=np.uint64) for x in rows["shingles"]]
        for left, right in _open_pairs(rows, percent):
            for i, j in zip(left.tolist(), right.tolist()):
                if forest.root(ids[i]) != forest.root(ids[j]) and _linked(sets[i], sets[j], percent):
                    forest.join(ids[i], ids[j])
                    links.append((ids[i], ids[j]))
        yield pd.DataFrame(links, columns=["a", "b"])


def _confirm(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep = [
            _linked(np.frombuffer(a, dtype=np.uint64), np.frombuffer(b, dtype=np.uint64), percent)
            for a, b in zip(batch["shingles_a"], batch["shingles_b"])
        ]
        yield batch.loc[keep, ["a", "b"]]


def _deal(members: DataFrame) -> DataFrame:
    """Members (bucket, hub, id, joined) dealt into cells of two blocks of their bucket.

    The hub has been compared with everyone, and members linked to it need not be compared among
    themselves. So a cell has strays, which are not linked to the hub, on one side at least, and a
    single stray meets each block of a large bucket once.
    """
    others = members.where("id <> hub").withColumn("stray", F.col("joined") != F.col("hub"))
    counts = {"size": F.count(F.lit(1)), "strays": F.count_if("stray")}
    sized = with_plain_totals(others, "bucket", counts).where("size > 1 AND strays > 0")
    whole = F.col("size") <= BLOCK
    of_strays = F.when(whole, 1).otherwise(F.ceil(F.col("strays") / BLOCK)).cast("int")
    of_linked = F.when(whole, 0).otherwise(F.ceil((F.col("size") - F.col("strays")) / BLOCK)).cast("int")
    among_strays = F.pmod(F.xxhash64("id"), of_strays).cast("int")
    among_linked = of_strays + F.pmod(F.xxhash64("id"), F.greatest(of_linked, F.lit(1))).cast("int")
    block = F.when(F.col("stray") | whole, among_strays).otherwise(among_linked)
    met = F.when(F.col("stray"), of_strays + of_linked).otherwise(of_strays)
    dealt = sized.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
    cell = F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other"))
    return dealt.select(
        cell.alias("cell"), "bucket", "id", "joined", "block", (F.col("block") != F.col("other")).alias("mixed")
    )


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Components of near-duplicate documents: (id, n_shingles, component_id, kept).

    Two documents are linked when the shingles of ``words`` words that they share are at least
    ``percent`` hundredths of those that either has. ``component_id`` is the smallest id that
    links lead to, and its document is the one kept.

    A text of fewer words is one shingle; a null, empty or blank text has none and is linked
    with nothing. Rows that repeat an id are one node. A row with a null id is linked with nothing, has no
    component and is kept. Ids are integers; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(rows.mapInPandas(lambda batches: _sketches(batches, words), _SKETCH))
    usable = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    classes = cut_lineage(with_plain_totals(usable.select("id", "set_key"), "set_key", {"speaker": F.min("id")}))
    speakers = cut_lineage(usable.join(classes.where("id = speaker"), ["id", "set_key"], "left_semi"))

    buckets = speakers.select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("hub"))
    shared = cut_lineage(shared.where("size > 1").select("bucket", "hub"))
    members = cut_lineage(buckets.join(shared, "bucket"))

    sets = cut_lineage(
        rows.join(members.select("id").distinct(), "id").mapInPandas(
            lambda batches: (
                pd.DataFrame({"id": b["id"], "shingles": [shingle_set(t, words).tobytes() for t in b["text"]]})
                for b in batches
            ),
            "id long, shingles binary",
        )
    )
    to_hub = members.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    hub_links = cut_lineage(
        to_hub.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b")), "b")
        .mapInPandas(lambda batches: _confirm(batches, percent), "a long, b long")
    )

    at_hub = hub_links.select(F.col("a").alias("hub"), F.col("b").alias("id"), F.lit(True).alias("linked"))
    joined = F.when(F.col("linked"), F.col("hub")).otherwise(F.col("id"))
    known = speakers.select("id", "n_shingles", "registers", "bands")
    cells = _deal(members.join(at_hub, ["hub", "id"], "left").withColumn("joined", joined))
    possible = _by_cell(cells.join(known, "id")).mapInPandas(
        lambda batches: _possible_members(batches, percent),
        "cell long, id long, joined long, block int, mixed boolean",
    )
    more_links = _by_cell(possible.join(known.drop("bands").join(sets, "id"), "id")).mapInPandas(
        lambda batches: _links_in_cells(batches, percent), "a long, b long"
    )
    copies = classes.where("id <> speaker").select("id", "speaker")
    components = connected_components(hub_links.union(more_links).union(copies)).withColumnRenamed("node", "doc")

    component = F.coalesce("component", "doc")
    return (
        sketches.select(F.col("id").alias("doc"), "n_shingles")
        .join(components, "doc", "left")
        .select(
            F.col("doc").alias(id_col),
            "n_shingles",
            component.alias("component_id"),
            F.col("doc").eqNullSafe(component).alias("kept"),
        )
    )
