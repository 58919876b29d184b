"""Languages word by word: a linear-chain conditional random field over code-switched text.

Each word is scored for each language by its affixes and character n-grams and by a lexicon of
whole words, all hashed into tables of learned weights. Learned transitions between languages say
how likely a text is to switch from one word to the next. Forward-backward turns both into the
probability of each language at each word; a text's language is the one with most words.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.labelled import bounded_sample

PLACES = 1 << 17  # of the table of n-grams; the lexicon has as many
NGRAMS = (2, 3, 4)  # in bytes; the space before a word counts as its first, the one after it as its last
EXCERPT = 600  # characters of a labelled text that are learned from
SPAN = 12  # words between switches in the texts that the model learns from
LENGTH = 48  # words of each of these texts
EPOCHS = 6
STEP = 0.3
AT_ONCE = 2_000_000  # bytes of text scored together

_LETTERLIKE = re.compile(r"[^\W\d_]")  # with signs such as ½ and Ⅷ
UNKNOWN = "und"
_POSITION = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def has_letter(text: str | None) -> bool:
    """Whether a text has a character of Unicode's category L."""
    return any(match[0].isalpha() for match in _LETTERLIKE.finditer(text or ""))


def _places(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram places by byte and n-gram length, word starts, lexicon places and words by text."""
    data = [b" " + " ".join(text.lower().split()).encode() for text in texts]
    flat = np.frombuffer(b"".join(data) + b"    ", dtype=np.uint8).astype(np.uint32)
    size = len(flat) - 4
    starts = np.flatnonzero(flat[:size] == 32)
    gram, grams = flat[:size].copy(), []
    for n in range(2, max(NGRAMS) + 1):
        gram |= flat[n - 1 : size + n - 1] << np.uint32(8 * (n - 1))
        if n in NGRAMS:
            grams.append(((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(15))
    within = np.arange(size) - np.repeat(starts, np.diff(starts, append=size))
    letters = (flat[:size].astype(np.uint64) + np.uint64(7)) * _POSITION[within & 63]
    words = np.add.reduceat(letters, starts) if len(starts) else letters
    lexicon = ((words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)).astype(np.int64)
    counts = np.array([text.count(b" ") for text in data], dtype=np.int64)
    return np.stack(grams).astype(np.int32), starts, lexicon, counts


@dataclasses.dataclass
class LanguageModel:
    """Weights by place and language, and by pair of neighbouring languages."""

    languages: list[str]
    ngrams: np.ndarray
    lexicon: np.ndarray
    switches: np.ndarray

    def emissions(self, places: tuple) -> np.ndarray:
        """The score of each language at each word."""
        grams, starts, lexicon, _ = places
        if len(starts) == 0:
            return np.zeros((0, len(self.languages)), dtype=np.float32)
        scores = self.ngrams[grams[0]]
        for row in grams[1:]:
            scores += self.ngrams[row]
        return np.add.reduceat(scores, starts, axis=0) + self.lexicon[lexicon]

    def marginals(self, emissions: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The probability of each language at each word; ``counts`` are the words by text.

        All texts advance together, word by word, the longest ones to the end.
        """
        order = np.argsort(-counts, kind="stable")
        first = (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
        local = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        move = np.exp(self.switches).astype(np.float32)
        forward = local.copy()
        for t in range(1, len(active)):
            at = first[: active[t]] + t
            ahead = (forward[at - 1] @ move) * local[at]
            forward[at] = ahead / ahead.sum(axis=1, keepdims=True)
        backward = np.ones_like(local)
        for t in range(len(active) - 2, -1, -1):
            at = first[: active[t + 1]] + t
            behind = (backward[at + 1] * local[at + 1]) @ move.T
            backward[at] = behind / behind.sum(axis=1, keepdims=True)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language with most words of each text, and its share of them."""
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        lettered = [i for i, text in enumerate(texts) if has_letter(text)]
        lettered.sort(key=lambda i: len(texts[i]))
        while lettered:
            part, size = [], 0
            while lettered and (not part or size + len(texts[lettered[-1]]) <= AT_ONCE):
                part.append(lettered.pop())
                size += len(texts[part[-1]])
            places = _places([texts[i] for i in part])
            counts = places[3]
            marginals = self.marginals(self.emissions(places), counts)
            shares = np.add.reduceat(marginals, np.cumsum(counts) - counts, axis=0) / counts[:, None]
            for i, share in zip(part, shares):
                best = int(share.argmax())
                names[i], scores[i] = self.languages[best], float(min(share[best], 1.0))
        return names, scores


def _switching_texts(texts: list[str], labels: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Texts of ``LENGTH`` words, made of spans of the given ones, and the label of each word."""
    spans = []
    for text, label in zip(texts, labels):
        words = text.split()
        spans += [(words[i : i + SPAN], label) for i in range(0, len(words), SPAN)]
    order = np.random.default_rng(0).permutation(len(spans))
    words = [word for i in order for word in spans[i][0]]
    owners = np.repeat([spans[i][1] for i in order], [len(spans[i][0]) for i in order])
    whole = len(words) // LENGTH * LENGTH
    mixed = [" ".join(words[i : i + LENGTH]) for i in range(0, whole, LENGTH)]
    return mixed, owners[:whole].astype(np.int64).reshape(-1, LENGTH)


def fit_languages(texts: list[str], languages: list[str]) -> LanguageModel:
    """Weights that make the labels of code-switched texts most likely, by AdaGrad."""
    names = sorted(set(languages))
    mixed, labels = _switching_texts(texts, np.array([names.index(name) for name in languages], dtype=np.int64))
    shape = (PLACES, len(names))
    model = LanguageModel(names, np.zeros(shape, np.float32), np.zeros(shape, np.float32), np.zeros((len(names),) * 2))
    seen = [np.full(part.shape, 1e-6) for part in (model.ngrams, model.lexicon, model.switches)]

    def descend(part: int, weights: np.ndarray, gradient: np.ndarray) -> None:
        seen[part] += gradient**2
        weights -= (STEP * gradient / np.sqrt(seen[part])).astype(weights.dtype)

    random = np.random.default_rng(1)
    one = np.eye(len(names), dtype=np.float32)
    for _ in range(EPOCHS):
        for batch in np.array_split(random.permutation(len(mixed)), max(1, len(mixed) // 128)):
            places = _places([mixed[i] for i in batch])
            grams, starts, lexicon, counts = places
            if len(counts) == 0 or (counts != LENGTH).any():
                continue
            truth = one[labels[batch]]
            share = model.marginals(model.emissions(places), counts).reshape(truth.shape)
            miss = (share - truth).reshape(-1, len(names)) / len(batch)
            by_byte = np.repeat(miss, np.diff(starts, append=grams.shape[1]), axis=0)
            for part, weights, rows, amounts in (
                (0, model.ngrams, grams.ravel(), np.tile(by_byte, (len(NGRAMS), 1))),
                (1, model.lexicon, lexicon, miss),
            ):
                gradient = np.stack([np.bincount(rows, column, PLACES) for column in amounts.T], axis=1)
                descend(part, weights, gradient)
            pairs = share[:, :-1, :, None] * share[:, 1:, None, :] - truth[:, :-1, :, None] * truth[:, 1:, None, :]
            descend(2, model.switches, pairs.sum(axis=(0, 1)) / len(batch))
    return model


def learn_languages(
    labelled: DataFrame, id_col: str, text_col: str, language_col: str, limit: int = 6_000
) -> LanguageModel | None:
    """A model learned from excerpts of about ``limit`` labelled texts, picked by a hash of their id.

    Rows without a label or text are left out; if none is left, there is no model.
    """
    known = labelled.where(F.col(language_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    start = F.pmod(F.xxhash64(id_col), F.greatest(F.lit(1), F.length(text_col) - EXCERPT)).cast("int") + 1
    excerpts = bounded_sample(known, id_col, limit).select(
        F.substring(text_col, start, F.lit(EXCERPT)).alias("text"), F.col(language_col).alias("language")
    )
    rows = sorted(excerpts.collect())
    return fit_languages([row["text"] for row in rows], [row["language"] for row in rows]) if rows else None


def predict_languages(
    docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of most words of each text: (id, language, score), score being their share.

    Whole texts are labelled. One that is null or has no letter is ``und`` with score 0, as is every
    text without a model. Other columns are ignored.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].to_list()
            names, scores = held.value.predict(texts) if held.value else ([UNKNOWN] * len(texts), [0.0] * len(texts))
            yield pd.DataFrame({"id": batch["id"], "language": names, "score": scores})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(predict, f"id {kind}, language string, score double").withColumnRenamed("id", id_col)
