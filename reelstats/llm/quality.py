"""Quality scores from how well text compresses next to good and next to bad examples.

Two zstandard dictionaries are built, one from texts labelled good and one from texts labelled
bad. A text is compressed with each; which of the two helps more, relative to the size that
remains, says which kind of text it resembles. A logistic curve turns that difference into a
probability, together with how far the text shrinks at all, without which text that repeats
itself, and so shrinks to nothing under either dictionary, could not be told.

Texts are compared by spelling pattern, not by vocabulary: letters become ``a`` or ``A`` and
digits ``0``, so examples in one language serve for others.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.labelled import bounded_sample

DICTIONARY_BYTES = 16_000
EXAMPLE_CHARS = 3_000  # of one text, from a place in it that its id decides
SAMPLE_BYTES = 1_000
BLOCK = 500  # compressed at once: short enough for the dictionary to matter to all of it
HEADER = 10  # bytes of every compressed block that say nothing about the text


def _pattern_table() -> bytes:
    def pattern(code: int) -> str:
        char = chr(code)
        if code >= 0xC0 or char.isascii() and char.islower():
            return "a"
        if char.isascii() and (char.isupper() or char.isdigit()):
            return "A" if char.isupper() else "0"
        return char

    return "".join(map(pattern, range(256))).encode("latin-1")


_PATTERN = _pattern_table()
_LATER_BYTES = bytes(range(0x80, 0xC0))  # all but the first byte of a character beyond ASCII


def spelling_pattern(text: str | None) -> bytes:
    return (text or "").encode().translate(_PATTERN, _LATER_BYTES)


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Dictionaries of good and bad text, and the logistic curve over both features."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def features(self, texts: pd.Series) -> np.ndarray:
        """Per text the relative difference of both compressed sizes, and how far it shrinks."""
        pair = [
            zstandard.ZstdCompressor(level=1, dict_data=zstandard.ZstdCompressionDict(data))
            for data in (self.good, self.bad)
        ]
        rows = []
        for text in texts:
            data = spelling_pattern(text)
            blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
            good, bad = (sum(len(by.compress(block)) - HEADER for block in blocks) for by in pair)
            rows.append(((bad - good) / (bad + good + 2 * HEADER), (bad + good) / (len(data) + 2 * HEADER)))
        return np.array(rows, dtype=float).reshape(-1, 2)

    def score(self, texts: pd.Series) -> np.ndarray:
        value = self.features(texts) @ np.array(self.curve[:2]) + self.curve[2]
        return 1.0 / (1.0 + np.exp(-np.clip(value, -35, 35)))


def _dictionary(examples: list[str]) -> bytes:
    data = [spelling_pattern(text) for text in examples]
    samples = [text[i : i + SAMPLE_BYTES] for text in data for i in range(0, len(text), SAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: take them as they are
        return b"".join(samples)[:DICTIONARY_BYTES]


def _fit_curve(features: np.ndarray, labels: np.ndarray, penalty: float = 0.01) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, on features brought to the same scale."""
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([(features - centre) / scale, np.ones(len(features))])
    w = np.zeros(3)
    for _ in range(50):
        p = 1.0 / (1.0 + np.exp(-np.clip(x @ w, -35, 35)))
        slope = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(3)
        w = w + np.linalg.solve(slope, x.T @ (labels - p) - penalty * w)
    a, b = w[:2] / scale
    return float(a), float(b), float(w[2] - w[:2] @ (centre / scale))


def learn_quality(labelled: DataFrame, id_col: str, text_col: str, label_col: str, limit: int = 12_000) -> QualityModel:
    """Dictionaries and curve from rows labelled 1 (good) or 0 (bad); other labels are left out.

    About ``limit`` rows at most are used, picked by a hash of their id: half of them for the
    dictionaries, half for the curve. If either half lacks a label, every text scores 0.5.
    """
    known = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).alias("label")
    )
    sample = bounded_sample(known, "id", limit)
    half = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2))
    room = F.greatest(F.lit(1), F.length("text") - EXAMPLE_CHARS)
    start = F.pmod(F.xxhash64("id", F.lit("start")), room).cast("int") + 1
    examples = sample.where(half == 0).select("label", F.substring("text", start, F.lit(EXAMPLE_CHARS)).alias("text"))
    texts: dict[int, list[str]] = {0: [], 1: []}
    for row in examples.collect():
        texts[row["label"]].append(row["text"])
    model = QualityModel(_dictionary(texts[1]), _dictionary(texts[0]))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            difference, shrinking = model.features(batch["text"]).T
            yield pd.DataFrame({"label": batch["label"], "difference": difference, "shrinking": shrinking})

    measured = (
        sample.where(half == 1).mapInPandas(measure, "label int, difference double, shrinking double").collect()
    )
    labels = np.array([row["label"] for row in measured], dtype=float)
    if not (texts[0] and texts[1] and 0 < labels.sum() < len(labels)):
        return model
    curve = _fit_curve(np.array([row[1:] for row in measured]), labels)
    return dataclasses.replace(model, curve=curve)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How likely each text is good: (id, score), the score between 0 and 1.

    Whole texts are scored, row by row. A null text counts as empty; an empty one gets the score
    of text that favours neither dictionary. Other columns are ignored.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": model.score(batch["text"])})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInPandas(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
