"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

A text is cut into the pieces of a vocabulary so that their scores add up to the most. That is a
product of matrices in max-plus algebra: a chunk of text maps the state at its start to the state
at its end, the state being how far the piece that crosses the boundary reaches into the next
chunk. Long texts are cut into chunks; each gives its matrix; a scan combines the matrices, which
is associative, and fixes the state at every boundary; and each chunk is then cut into pieces by
itself. The result scores the same as if the text had been encoded in one go.
"""

from __future__ import annotations

import dataclasses
import functools
import math
import re
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.groups import cut_lineage

SPACE = "▁"  # how pieces write a space; the character itself, in a text, becomes bytes
CHUNK = 50_000  # characters; longer texts are encoded in chunks
CHUNKS_AT_ONCE = 100  # that a worker hands on together
NEVER = -(2**60)
PRECISION = 1_000_000  # steps of a unigram model's scores
UNKNOWN_PENALTY = 10  # by which such a model puts unknown characters below its rarest piece
MEMO = 150_000  # words whose pieces a worker remembers


@dataclasses.dataclass(frozen=True)
class Vocabulary:
    """Pieces with their ids and scores, ids and scores of single bytes, and the longest piece's length.

    A unigram model gives pieces their own scores. One that only ranks them, as byte-pair encoding
    does, has them scored as words of their rank are expected to occur, by Zipf's law. Scores are whole
    numbers, so that sums do not depend on their order.
    """

    pieces: dict[str, tuple[int, int]]
    byte_ids: tuple[int, ...]
    byte_scores: tuple[int, ...]
    longest: int

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        plain = [
            i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))
        ]
        plain.sort(key=lambda i: (-model.get_score(i), i))
        own = {i: model.get_score(i) for i in plain}
        if all(score.is_integer() for score in own.values()):
            total = math.log(sum(1 / (rank + 3) for rank in range(len(plain))))
            scores = [-round(1000 * (math.log(rank + 3) + total)) for rank in range(len(plain) + 1)]
            byte_scores = [scores[-1]] * 256
        else:
            scores = [round(PRECISION * own[i]) for i in plain]
            # A character outside the vocabulary counts once, at its first byte
            unknown = round(PRECISION * (min(own.values()) - UNKNOWN_PENALTY))
            byte_scores = [0 if 0x80 <= byte < 0xC0 else unknown for byte in range(256)]
        return cls(
            {model.id_to_piece(i): (i, score) for i, score in zip(plain, scores)},
            tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)),
            tuple(byte_scores),
            max(len(model.id_to_piece(i)) for i in plain),
        )

    @functools.cached_property
    def words(self) -> re.Pattern[str]:
        """Stretches of text that no piece crosses the border of."""
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            return re.compile(r".+", re.DOTALL)
        if any("\n" in piece for piece in self.pieces):
            return re.compile(" *[^ ]+| +")
        return re.compile(" *[^ \n]+| +|\n")

    @functools.cached_property
    def bytes_of(self) -> dict[int, bytes]:
        """What each id stands for in a text."""
        plain = {i: piece.replace(SPACE, " ").encode() for piece, (i, _) in self.pieces.items()}
        return plain | {i: bytes([byte]) for byte, i in enumerate(self.byte_ids)}


class Encoder:
    """Cuts texts into pieces; remembers the words it has cut."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.memo: dict[str, bytes] = {}
        self.scores = dict(zip(vocabulary.byte_ids, vocabulary.byte_scores)) | dict(vocabulary.pieces.values())
        self.characters = frozenset(piece.replace(SPACE, " ") for piece in vocabulary.pieces if len(piece) == 1)
        self.matcher = ahocorasick.Automaton()
        for piece, (i, score) in vocabulary.pieces.items():
            self.matcher.add_word(piece.replace(SPACE, " "), (len(piece), _packed(i), score))
        self.matcher.make_automaton()

    def _matches(self, word: str) -> Iterable[tuple[int, tuple[int, bytes, int]]]:
        """Every piece in ``word``, and the bytes of every character that is no piece, by end."""
        found = self.matcher.iter(word)
        if self.characters.issuperset(word):
            return found
        byte_ids, scores = self.vocabulary.byte_ids, self.vocabulary.byte_scores
        raw = [(i, char.encode()) for i, char in enumerate(word) if char not in self.characters]
        added = [(i, (1, _packed(*(byte_ids[byte] for byte in data)), sum(scores[byte] for byte in data))) for i, data in raw]
        return sorted([*found, *added], key=lambda match: match[0])

    def best_ends(self, word: str, last_start: int) -> tuple[list[int], list[tuple[int, bytes] | None]]:
        """Best score of each end in ``word``, from pieces that start before ``last_start``, and
        for each end the start and ids of the last piece."""
        best, back = [0] + [NEVER] * len(word), [None] * (len(word) + 1)
        for last, (length, ids, score) in self._matches(word):
            start = last + 1 - length
            score += best[start]
            if score > best[last + 1] and start < last_start:
                best[last + 1] = score
                back[last + 1] = start, ids
        return best, back

    def cut(self, word: str, end: int, last_start: int) -> bytes:
        """The ids of the best pieces up to ``end``, as 32-bit integers."""
        back, parts = self.best_ends(word, last_start)[1], []
        while end:
            end, ids = back[end]
            parts.append(ids)
        parts.reverse()
        return b"".join(parts)

    def ids_of(self, text: str) -> bytes:
        if len(self.memo) > MEMO:
            self.memo.clear()
        memo, found = self.memo, self.vocabulary.words.findall(text)
        for word in set(found).difference(memo):
            memo[word] = self.cut(word, len(word), len(word))
        return b"".join([memo[word] for word in found])

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text, which pieces see as if a space came before it."""
        return np.frombuffer(self.ids_of(" " + text), np.int32) if text else _NO_IDS

    def _score(self, ids: bytes) -> int:
        return sum(map(self.scores.__getitem__, np.frombuffer(ids, np.int32).tolist()))

    def _parts(self, text: str, entry: int, size: int) -> tuple[bytes, str, int]:
        """The ids of a chunk after its first ``entry`` characters and before its last word; that
        word with what follows the chunk; and where in it the chunk ends."""
        words = self.vocabulary.words.findall(text[entry:size])
        head = "".join(words[:-1])
        return self.ids_of(head), text[entry + len(head) :], size - entry - len(head)

    def matrix(self, text: str, size: int) -> np.ndarray:
        """Best scores from each entry state to each exit state of a chunk of ``size`` characters.

        ``text`` is the chunk and as many characters after it as a piece can reach.
        """
        states = self.vocabulary.longest
        marks = [match.start() for match in self.vocabulary.words.finditer(text, 0, size)]
        shared = next((mark for mark in marks[:-1] if mark >= states), None)  # from here, all entries agree
        middle = self._score(self.ids_of(text[shared : marks[-1]])) if shared else 0
        scores = np.full((states, states), NEVER, dtype=np.int64)
        for entry in range(min(states, size + 1)):
            if entry == size:
                scores[entry, 0] = 0
                continue
            if shared:
                done, last, inside = self.ids_of(text[entry:shared]), text[marks[-1] :], size - marks[-1]
            else:
                done, last, inside = self._parts(text, entry, size)
            best, _ = self.best_ends(last, inside)
            before = self._score(done) + middle
            for exit_state, score in enumerate(best[inside : inside + states]):
                if score > NEVER:
                    scores[entry, exit_state] = score + before
        return scores

    def between(self, text: str, size: int, entry: int, exit_state: int) -> np.ndarray:
        """The ids of a chunk, given the states at both ends."""
        if entry >= size:
            return _NO_IDS
        done, last, inside = self._parts(text, entry, size)
        return np.frombuffer(done + self.cut(last, inside + exit_state, inside), np.int32)


_NO_IDS = np.array([], dtype=np.int32)


def _packed(*ids: int) -> bytes:
    return np.array(ids, dtype=np.int32).tobytes()


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product of two transfer matrices."""
    return np.maximum((a[:, :, None] + b[None, :, :]).max(axis=1), NEVER)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at every boundary of the best path through all chunks, both outer ones 0.

    Chunks are combined two by two, level by level; the path is then fixed from the top down.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        row = levels[-1]
        levels.append([times(*row[i : i + 2]) if i + 1 < len(row) else row[i] for i in range(0, len(row), 2)])
    states = [0, 0]
    for row in reversed(levels[:-1]):
        inner = []
        for i in range(0, len(row), 2):
            inner.append(states[i // 2])
            if i + 1 < len(row):
                inner.append(int((row[i][states[i // 2]] + row[i + 1][:, states[i // 2 + 1]]).argmax()))
        states = [*inner, states[-1]]
    return states


def _boundaries(chunks: pd.DataFrame) -> pd.DataFrame:
    ordered = chunks.sort_values("chunk")
    side = math.isqrt(len(ordered["matrix"].iat[0]) // 8)
    states = boundary_states([np.frombuffer(data, np.int64).reshape(side, side) for data in ordered["matrix"]])
    return pd.DataFrame(
        {"row": ordered["row"].to_numpy(), "chunk": ordered["chunk"].to_numpy(), "entry": states[:-1], "leaves": states[1:]}
    )


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text as ids of its pieces: (id, ids), from which ``decode`` gives the text back exactly.

    Texts of up to ``CHUNK`` characters are encoded where they are read. Of longer ones, chunks are
    spread over the cluster. Characters outside the vocabulary become bytes. A null or empty text
    has no ids. Rows that repeat an id are encoded each; other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)
    reach = vocabulary.longest - 1
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(held)
        for batch in batches:
            for rows in _slices(batch):
                yield pd.DataFrame({"id": rows["id"], "ids": [encoder.encode(text) for text in rows["text"]]})

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(held)
        for batch in batches:
            found = [encoder.matrix(text, size).tobytes() for text, size in zip(batch["text"], batch["size"])]
            yield pd.DataFrame({"row": batch["row"], "chunk": batch["chunk"], "matrix": found})

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(held)
        for batch in batches:
            columns = (batch[name] for name in ("text", "size", "entry", "leaves"))
            found = [encoder.between(*chunk) for chunk in zip(*columns)]
            yield batch[["row", "id", "chunk"]].assign(ids=found)

    short = rows.where(F.length("text") <= CHUNK).mapInPandas(whole, f"id {kind}, ids array<int>")
    numbered = rows.where(F.length("text") > CHUNK).select(
        F.monotonically_increasing_id().alias("row"), "id", F.concat(F.lit(" "), "text").alias("text")
    )
    pieces = numbered.mapInPandas(_cut_up(reach), f"row long, id {kind}, chunk int, size int, text string")
    chunks = cut_lineage(pieces).repartition("row", "chunk")
    states = (
        chunks.mapInPandas(measure, "row long, chunk int, matrix binary")
        .groupBy("row")
        .applyInPandas(_boundaries, "row long, chunk int, entry int, leaves int")
    )
    joined = (
        chunks.join(states, ["row", "chunk"])
        .mapInPandas(parts, f"row long, id {kind}, chunk int, ids array<int>")
        .groupBy("row", "id")
        .agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
        .select("id", F.flatten("parts.ids").alias("ids"))
    )
    return short.union(joined).withColumnRenamed("id", id_col)


def _cut_up(reach: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cuts texts into chunks, each with the ``reach`` characters after it."""

    def cut_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, key, text in zip(batch["row"], batch["id"], batch["text"]):
                for first in range(0, len(text), CHUNK * CHUNKS_AT_ONCE):
                    starts = range(first, min(len(text), first + CHUNK * CHUNKS_AT_ONCE), CHUNK)
                    yield pd.DataFrame(
                        {
                            "row": row,
                            "id": key,
                            "chunk": [start // CHUNK for start in starts],
                            "size": [min(CHUNK, len(text) - start) for start in starts],
                            "text": [text[start : start + CHUNK + reach] for start in starts],
                        }
                    )

    return cut_up


def _slices(batch: pd.DataFrame, rows: int = 250) -> Iterator[pd.DataFrame]:
    """A batch in parts, so that results do not pile up in the worker."""
    for start in range(0, len(batch), rows):
        yield batch.iloc[start : start + rows]


_ENCODERS: dict[int, Encoder] = {}


def _encoder(held) -> Encoder:
    """This worker's encoder, kept from one task to the next with the words it knows."""
    if id(held.value) not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[id(held.value)] = Encoder(held.value)
    return _ENCODERS[id(held.value)]


def decode_ids(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    return b"".join(map(vocabulary.bytes_of.__getitem__, ids.tolist()))[1:].decode()


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id") -> DataFrame:
    """The texts that ``encode`` was given, null ones as empty: (id, ids, text)."""
    held = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kind = encoded.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in _slices(batch):
                yield part.assign(text=[decode_ids(np.asarray(ids, np.int32), held.value) for ids in part["ids"]])

    rows = encoded.select(F.col(id_col).alias("id"), "ids")
    return rows.mapInPandas(read, f"id {kind}, ids array<int>, text string").withColumnRenamed("id", id_col)
