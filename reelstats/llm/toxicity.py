"""Toxicity scores: logistic regression over hashed word n-grams, learned by FTRL-proximal.

A text's features are its words, pairs of neighbouring words, and pairs with one word between
them, each hashed to one of ``FEATURES`` places and counted once. FTRL-proximal gives every
place a learning rate of its own and keeps most weights at exactly zero, so that the weights
sent to the executors are a short sorted list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.labelled import bounded_sample
from reelstats.llm.shingles import distinct, mix, word_hashes

FEATURES = 1 << 20
BIAS = FEATURES  # a place of its own, present in every text
ALPHA, BETA, L1, L2 = 2.0, 1.0, 8.0, 0.0
EPOCHS = 4

_PUNCTUATION = bytes(ord(c) for c in map(chr, range(128)) if not c.isalnum())
_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def _places(text: str | None) -> np.ndarray:
    words = word_hashes((text or "").encode().translate(_TO_SPACE))
    pairs, skips = words[:-1] * np.uint64(3) + words[1:], words[:-2] * np.uint64(5) + words[2:]
    return (mix(np.concatenate([words, pairs, skips])) & np.uint64(FEATURES - 1)).astype(np.int32)


def text_features(text: str | None) -> np.ndarray:
    """The places of a text's words, word pairs and skip-grams, each once, and the bias."""
    return np.append(distinct(_places(text)), np.int32(BIAS))


def _sigmoid(x: float) -> float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit_ftrl(examples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights by place, learned one example after another."""
    z, n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    l1 = np.full(FEATURES + 1, L1)
    l1[BIAS] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1[at], 0.0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(examples)):
            at = examples[i]
            w = weights(at)
            gradient = _sigmoid(w.sum()) - labels[i]
            z[at] += gradient - (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += gradient**2
    return weights(slice(None))


def _fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    examples, labels = [], []
    for batch in batches:
        examples += [text_features(text) for text in batch["text"]]
        labels += batch["label"].to_list()
    weights = fit_ftrl(examples, np.array(labels, dtype=float))
    used = np.flatnonzero(weights)
    yield pd.DataFrame({"place": used, "weight": weights[used]})


def learn_toxicity(labelled: DataFrame, id_col: str, text_col: str, label_col: str, limit: int = 10_000) -> np.ndarray:
    """Weights by place from rows labelled 0 or 1; rows with another label are left out.

    One task learns from about ``limit`` rows at most, picked by a hash of their id.
    """
    known = labelled.where(F.col(label_col).isin(0, 1))
    sample = bounded_sample(known, id_col, limit)
    texts = sample.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
    weights = np.zeros(FEATURES + 1, dtype=np.float32)
    for row in texts.coalesce(1).mapInPandas(_fit, "place int, weight double").collect():
        weights[row["place"]] = row["weight"]
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each text is toxic: (id, score), the score between 0 and 1.

    A null or empty text gets the score of a text about which nothing is known. Every row is
    scored by itself; other columns are ignored.
    """
    places = np.flatnonzero(weights).astype(np.int32)
    held = docs.sparkSession.sparkContext.broadcast((places, weights[places]))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = np.zeros(FEATURES + 1, dtype=np.float32)
        known[held.value[0]] = held.value[1]
        for batch in batches:
            scores = []
            for text in batch["text"]:
                places = _places(text)
                places = distinct(places[known[places] != 0])  # most have no weight
                scores.append(float(_sigmoid(known[places].sum() + known[BIAS])))
            yield pd.DataFrame({"id": batch["id"], "score": scores})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
