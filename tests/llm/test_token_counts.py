"""Token counts against the library that the vocabulary file belongs to."""

import os
import random

import pytest
from tokenizers import Tokenizer

from reelstats.llm import queries
from reelstats.llm.token_counts import BytePairs, count_tokens, merge_long_word, merge_words


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def vocabulary(vocabulary_file):
    return BytePairs.load(vocabulary_file)


def counted_by_library(texts, file):
    return [len(found.ids) for found in Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)]


def test_counts_equal_the_library_on_odd_texts(spark, vocabulary, vocabulary_file):
    pick = random.Random(5).choice
    texts = [
        "", "a", " ", "  \n\n x  ", "It's we'll 'S", "漢字かな" * 700, "é   x\x85y\x1cz", "😀👩‍👩‍👧 ٣٤ ½",
        "<|endoftext|>one  <|endoftext|> two", "<|endoftext", "a" * 5001, "".join(pick("aab") for _ in range(2100)),
        "".join(pick("etaoinshrdlu") for _ in range(9000)), "long text " * 500_000,
    ]
    rows = [(i, text, "x", 7) for i, text in enumerate(texts)] + [(None, None, None, None), (1, "a", "x", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_bytes string, id int")
    found = count_tokens(docs, vocabulary).collect()
    expected = list(zip(range(len(texts)), (len(t.encode()) for t in texts), counted_by_library(texts, vocabulary_file)))
    assert sorted(map(tuple, found), key=str) == sorted([*expected, (None, 0, 0), (1, 1, 1)], key=str)
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_both_ways_of_merging_agree(vocabulary):
    pick = random.Random(6).choice
    words = [bytes(pick(b"abcde \xc3\xa9") for _ in range(size)) for size in (1, 2, 3, 10, 100, 1500)] + [b"aaaa", b"the"]
    assert merge_words(words, vocabulary).tolist() == [merge_long_word(word, vocabulary) for word in words]
    assert merge_words([], vocabulary).tolist() == []


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        BytePairs.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_document_token_counts(spark, tables, request, vocabulary_file):
    folder = request.getfixturevalue(tables)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    expected = dict(zip(texts, counted_by_library(list(texts.values()), vocabulary_file)))
    rows = queries.document_token_counts(spark, folder).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == expected
    assert all(r.over_limit == (r.n_tokens > 512) and r.n_bytes == len(texts[r.doc_id].encode()) for r in rows)
