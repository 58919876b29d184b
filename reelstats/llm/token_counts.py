"""Token counts of byte-level BPE: merges applied to all words of a batch in step.

A text is split into words by the vocabulary's pattern, and each distinct word of a batch becomes a
row of symbols in one flat array. In every round each word merges all places of its lowest-ranked
pair at once; words without a pair in the list are finished. A token made by a merge only takes part
in merges of higher rank, so this gives what merging one place at a time would. The symbols left
are the tokens.

A word of thousands of symbols, such as encoded data, would need a round for nearly every rank. Such
words are merged together, rank after rank, looking only at places where a rank occurs.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split text: English contractions, then words, numbers and signs with a
# space before them, then the white space left.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
PIECE = 1 << 22  # characters whose words are held at once
LONG_WORD = 2048  # bytes from which a word is merged rank after rank
NO_RANK = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files: printable ones for themselves, the
    others, in order, for the letters from 256 on."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in printable]
    return [chr(byte) if byte in printable else chr(256 + others.index(byte)) for byte in range(256)]


@dataclass
class BytePairs:
    """The merges of a byte-level BPE vocabulary."""

    of_byte: np.ndarray  # symbol of each byte
    pairs: np.ndarray  # left symbol * 2**32 + right symbol, sorted
    ranks: np.ndarray  # of each pair; lower ones merge first
    merged: np.ndarray  # symbol that the pair of each rank becomes
    whole: list[str]  # strings that are one token wherever they stand

    @staticmethod
    def load(path: str) -> BytePairs:
        """Read a ``tokenizers`` file; one whose text handling goes beyond byte-level BPE is refused."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model, splitter, added = stored["model"], stored["pre_tokenizer"] or {}, stored["added_tokens"]
        plain = (
            model["type"] == "BPE"
            and splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and not stored["normalizer"]
            and not model.get("ignore_merges")
            and not any(token[rule] for token in added for rule in ("single_word", "lstrip", "rstrip"))
        )
        if not plain:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        symbols = model["vocab"]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        pairs = np.array([(symbols[left] << 32) + symbols[right] for left, right in merges], dtype=np.int64)
        order = np.argsort(pairs)
        return BytePairs(
            of_byte=np.array([symbols[letter] for letter in byte_letters()], dtype=np.int64),
            pairs=pairs[order],
            ranks=order.astype(np.int64),
            merged=np.array([symbols[left + right] for left, right in merges], dtype=np.int64),
            whole=[token["content"] for token in added],
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs, ``NO_RANK`` for those that never merge."""
        wanted = (left << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.ranks[at], NO_RANK)


def _every_other(follows: np.ndarray) -> np.ndarray:
    """Of places to merge, those left when one that follows a merged one is passed over.

    Such runs arise where a symbol pairs with itself: ``aaa`` merges its first two.
    """
    places = np.arange(len(follows))
    first = np.maximum.accumulate(np.where(follows, 0, places))
    return (places - first) % 2 == 0


def merge_words(words: list[bytes], vocabulary: BytePairs) -> np.ndarray:
    """The number of tokens of each word, all words merging in step."""
    counts = np.array([len(word) for word in words], dtype=np.int64)
    symbols = vocabulary.of_byte[np.frombuffer(b"".join(words), dtype=np.uint8)]
    word = np.repeat(np.arange(len(words)), counts)
    ranks = np.full(len(symbols), NO_RANK)  # of each symbol with the next
    changed = np.arange(len(symbols))
    while True:
        ranks[changed] = NO_RANK
        changed = changed[(changed >= 0) & (changed < len(symbols) - 1)]
        changed = changed[word[changed] == word[changed + 1]]
        ranks[changed] = vocabulary.rank(symbols[changed], symbols[changed + 1])
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        if len(starts) == 0:
            return counts
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(symbols)))
        left = lowest != NO_RANK  # words with nothing to merge are finished
        places = np.flatnonzero((ranks == lowest) & left)
        if len(places) == 0:
            return counts
        places = places[_every_other(np.diff(places, prepend=-2) == 1)]
        counts -= np.bincount(word[places], minlength=len(words))
        symbols[places] = vocabulary.merged[ranks[places]]
        left[places + 1] = False
        symbols, word, ranks = symbols[left], word[left], ranks[left]
        moved = np.cumsum(left)[places] - 1
        changed = np.concatenate([moved - 1, moved])


def merge_long_word(word: bytes, vocabulary: BytePairs) -> int:
    """The number of tokens of one word of any length, merged rank after rank."""
    symbols = np.append(vocabulary.of_byte[np.frombuffer(word, dtype=np.uint8)], -1)
    end = len(word)
    after, before = np.arange(1, end + 2), np.arange(-1, end)
    places_of: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def add(places: np.ndarray) -> None:
        ranks = vocabulary.rank(symbols[places], symbols[after[places]])
        order = np.argsort(ranks, kind="stable")
        found, starts = np.unique(ranks[order], return_index=True)
        for rank, part in zip(found.tolist(), np.split(places[order], starts[1:])):
            if rank == NO_RANK:
                continue
            if rank not in places_of:
                places_of[rank] = []
                heapq.heappush(waiting, rank)
            places_of[rank].append(part)

    add(np.arange(end - 1))
    count = end
    while waiting:
        rank = heapq.heappop(waiting)
        places = np.unique(np.concatenate(places_of.pop(rank)))
        places = places[symbols[places] >= 0]  # others were merged into the place before them
        places = places[vocabulary.rank(symbols[places], symbols[after[places]]) == rank]
        if len(places) == 0:
            continue
        places = places[_every_other(np.append(False, after[places[:-1]] == places[1:]))]
        gone = after[places]
        symbols[places] = vocabulary.merged[rank]
        symbols[gone] = -1
        after[places] = after[gone]
        before[after[places]] = places
        count -= len(places)
        changed = np.unique(np.concatenate([before[places], places]))
        changed = changed[changed >= 0]
        add(changed[after[changed] < end])
    return count


def _pieces(text: str) -> Iterator[str]:
    """``text`` in pieces of about ``PIECE`` characters, cut where a word surely ends: before the
    white space that follows something else."""
    start = 0
    while len(text) - start > PIECE:
        cut = WORD_END.search(text, start + PIECE)
        if cut is None:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:]


WORD_END = regex.compile(r"\S(?=\s)")


def _count_batch(texts: list[str], vocabulary: BytePairs) -> np.ndarray:
    """The number of tokens of each text."""
    counts = np.zeros(len(texts), dtype=np.int64)
    whole = regex.compile("|".join(regex.escape(s) for s in sorted(vocabulary.whole, key=len, reverse=True)) or r"(?!)")
    words: list[str] = []
    owners: list[tuple[int, int]] = []  # text, and how many words of it follow

    def settle() -> None:
        codes, distinct = pd.factorize(np.array(words, dtype=object))
        spelled = [word.encode("utf-8", "surrogatepass") for word in distinct]
        short = [i for i, word in enumerate(spelled) if len(word) < LONG_WORD]
        sizes = np.zeros(len(spelled), dtype=np.int64)
        sizes[short] = merge_words([spelled[i] for i in short], vocabulary)
        for i in set(range(len(spelled))).difference(short):
            sizes[i] = merge_long_word(spelled[i], vocabulary)
        text_of = np.repeat([text for text, _ in owners], [many for _, many in owners])
        np.add.at(counts, text_of, sizes[codes])
        words.clear()
        owners.clear()

    held = 0
    for number, text in enumerate(texts):
        parts = whole.split(text)
        counts[number] += len(parts) - 1
        for part in parts:
            for piece in _pieces(part):
                found = WORDS.findall(piece)
                words += found
                owners.append((number, len(found)))
                held += len(piece)
                if held >= PIECE:
                    settle()
                    held = 0
    if words:
        settle()
    return counts


def count_tokens(
    docs: DataFrame, vocabulary: BytePairs, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_bytes, n_tokens) of every row of ``docs``: the length in UTF-8 and in tokens.

    No tokens are added at the ends. The vocabulary's own added strings, such as an end-of-text mark,
    count as one token each where a text has them. A null or empty text has no bytes and no tokens;
    repeated rows and null ids are returned as they are; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = _count_batch(batch["text"].to_list(), vocabulary)
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["n_bytes"], "n_tokens": counts})

    sized = rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
    id_type = rows.schema["id"].dataType.simpleString()
    return sized.mapInPandas(count, f"id {id_type}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
