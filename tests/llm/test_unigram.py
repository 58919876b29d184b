"""Subwords of a unigram model, whose pieces have scores of their own."""

import struct

import numpy as np
import pytest
import sentencepiece

from reelstats.llm import subwords
from reelstats.llm.subwords import Encoder, Vocabulary

# Pieces and scores made up for the test, so that the best path is neither the longest nor the shortest pieces
PIECES = {
    "▁": -3.1, "a": -4.2, "b": -4.3, "c": -5.05, "n": -4.9, "ab": -6.7, "bc": -8.1, "abc": -12.4, "▁a": -5.3, "▁ab": -9.9,
    "an": -6.05, "na": -5.15, "ana": -9.3, "▁ban": -8.2, "cab": -7.7, "\n": -7.3,
}


def field(number, data):
    """A field of a protocol buffer: bytes, a float or a small integer."""
    if isinstance(data, bytes):
        size, head = len(data), b""
        while size > 127:
            head, size = head + bytes([size & 127 | 128]), size >> 7
        return key(number, 2) + head + bytes([size]) + data
    return key(number, 5) + struct.pack("<f", data) if isinstance(data, float) else key(number, 0) + bytes([data])


def key(number, kind):
    tag = number << 3 | kind
    return bytes([tag]) if tag < 128 else bytes([tag & 127 | 128, tag >> 7])


@pytest.fixture(scope="module")
def model_file(tmp_path_factory):
    unknown, control, byte = 2, 3, 6
    rows = [("<unk>", 0.0, unknown), ("<s>", 0.0, control), ("</s>", 0.0, control)]
    rows += [(f"<0x{i:02X}>", 0.0, byte) for i in range(256)] + [(piece, score, 1) for piece, score in PIECES.items()]
    pieces = b"".join(field(1, field(1, p.encode()) + field(2, score) + field(3, kind)) for p, score, kind in rows)
    trainer = field(2, field(3, 1) + field(35, 1))  # a unigram model that falls back to bytes
    normalizer = field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    path = tmp_path_factory.mktemp("model") / "unigram.model"
    path.write_bytes(pieces + trainer + normalizer)
    return str(path)


def made_up_texts():
    random = np.random.default_rng(3)
    return ["".join(random.choice(list("aabbcnn  é\n日"), size)) for size in (1, 2, 3, 5, 8, 13, 40, 100, 300) for _ in range(20)]


def test_ids_are_those_of_the_model(model_file):
    encoder, model = Encoder(Vocabulary.load(model_file)), sentencepiece.SentencePieceProcessor(model_file=model_file)
    for text in made_up_texts():
        assert encoder.encode(text).tolist() == model.encode(text), text


def test_chunks_give_the_same_ids(spark, model_file, monkeypatch):
    vocabulary = Vocabulary.load(model_file)
    monkeypatch.setattr(subwords, "CHUNKS_AT_ONCE", 2)
    texts = ["ban ana cab\n" * 20_000, "abcab" * 30_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.ids for r in subwords.encode(rows, vocabulary).collect()}
    assert found == {i: Encoder(vocabulary).encode(text).tolist() for i, text in enumerate(texts)}
