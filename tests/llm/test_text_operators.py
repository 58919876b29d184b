"""Operators on small rows made up for the tests, odd ones included."""

import hashlib
import os

import numpy as np
import pytest

from reelstats.llm.chat import escape, format_branches, format_turns, read_turns, unescape
from reelstats.llm.components import connected_components
from reelstats.llm.decontamination import benchmark_matches
from reelstats.llm.exact_duplicates import exact_duplicates
from reelstats.llm.labelled import fold
from reelstats.llm.languages import learn_languages, predict_languages
from reelstats.llm.line_duplicates import drop_common_lines
from reelstats.llm.main_text import extract_main_text, page_templates
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.quality import learn_quality, score_quality
from reelstats.llm.shingles import shingle_set
from reelstats.llm.subwords import Encoder, Vocabulary, boundary_states, decode, decode_ids, encode
from reelstats.llm.toxicity import learn_toxicity, score_toxicity

DOCS = "doc_id long, text string, length int, size int, part string"  # the last three clash with inner names


def docs(spark, texts):
    return spark.createDataFrame([(i, text, 1, 2, "x") for i, text in enumerate(texts)], DOCS)


def words(start, count):
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_exact_duplicates(spark):
    rows = {r.doc_id: r for r in exact_duplicates(docs(spark, ["Ab", "aB", None, "", "É", "é", "x" * 90_000])).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in rows.items()} == {
        0: (1, 2, False), 1: (1, 2, True), 2: (3, 2, False), 3: (3, 2, True),
        4: (4, 1, True), 5: (5, 1, True), 6: (6, 1, True),
    }
    assert bytes(rows[0].text_hash) == hashlib.sha256(b"ab").digest()
    assert exact_duplicates(docs(spark, [])).count() == 0


def test_common_lines_go_from_every_document(spark):
    texts = [f" Shared\t\nown {i}\n\nshared" for i in range(3)] + [None, "", "own 0", "shared"]
    rows = {r.doc_id: r for r in drop_common_lines(docs(spark, texts), min_docs=3).collect()}
    assert (rows[0].text, rows[0].n_lines, rows[0].n_dropped) == ("own 0\n", 4, 2)
    assert (rows[3].text, rows[3].n_lines, rows[3].n_dropped) == ("", 1, 0)
    assert (rows[5].text, rows[6].text, rows[6].n_dropped) == ("own 0", "", 1)


def test_near_duplicates_follow_links_past_the_smallest(spark):
    # a chain: each text shares 82 % of its shingles with the next, less with the one after
    texts = [words(i * 10, 100) for i in range(4)] + [words(0, 100).upper(), None, " ", "one", "ONE", words(5000, 300)]
    rows = {r.doc_id: (r.component_id, r.kept) for r in near_duplicates(docs(spark, texts), words=3, percent=81).collect()}
    assert {i: c for i, (c, _) in rows.items()} == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    assert [i for i, (_, kept) in rows.items() if not kept] != [] and rows[0][1] and not rows[4][1]
    assert near_duplicates(docs(spark, [])).count() == 0


def test_connected_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(31, 30), (31, 30), (40, 40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(21)} | {30: 30, 31: 30}


def test_benchmark_items_in_long_documents(spark):
    items = spark.createDataFrame([(1, words(0, 20)), (2, words(100, 50)), (3, None), (4, "a b")], "item_id long, text string")
    long = words(9000, 3000) + " " + words(100, 50) + " " + words(20000, 3000)
    found = benchmark_matches(docs(spark, [long, words(0, 20).upper(), words(0, 10), None, "", "A b"]), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 2), (1, 1), (5, 4)]
    assert benchmark_matches(docs(spark, [long]), items.limit(0)).count() == 0


def test_benchmark_items_shorter_than_a_shingle(spark):
    items = [(1, "a b"), (2, "A  B"), (3, "w7"), (4, "b a"), (5, words(40, 4)), (6, " ")]
    texts = [f"{words(0, 30)} a b {words(30, 30)} a b", "a b", "a", "a-b w70", f"{words(40, 3)} x w43", None]
    short = spark.createDataFrame(items, "item_id long, text string")
    found = [(r.doc_id, r.item_id, r.n_shared, r.n_shingles) for r in benchmark_matches(docs(spark, texts), short).collect()]
    assert sorted(found) == [(0, 1, 1, 1), (0, 2, 1, 1), (0, 3, 1, 1), (0, 5, 1, 1), (1, 1, 1, 1), (1, 2, 1, 1)]


def test_shingle_sets_ignore_case_and_spacing():
    assert (shingle_set("A b\tC d", 3) == shingle_set(" a B  c D\n", 3)).all()
    assert len(shingle_set("a b", 3)) == 1 and len(shingle_set(None, 3)) == 0
    long = words(0, 200_000)
    assert len(shingle_set(long, 3)) == 199_998


def test_subwords_round_trip_and_chunks(spark, vocabulary):
    texts = [None, "", " ", "▁ a  b\n\n", "naïve 日本語 \U0001f600", "ab " * 40_000, "x" * 60_000]
    rows = {r.doc_id: r.text for r in decode(encode(docs(spark, texts), vocabulary), vocabulary).collect()}
    assert rows == {i: text or "" for i, text in enumerate(texts)}
    encoder, text, size = Encoder(vocabulary), " " + "some readable words, then▁more\n" * 9, 40
    chunks = [(text[i : i + size + vocabulary.longest - 1], min(size, len(text) - i)) for i in range(0, len(text), size)]
    states = boundary_states([encoder.matrix(*chunk) for chunk in chunks])
    ids = np.concatenate([encoder.between(*chunk, a, b) for chunk, a, b in zip(chunks, states, states[1:])])
    assert decode_ids(ids, vocabulary) == text[1:]
    assert encoder._score(ids.tobytes()) == encoder._score(encoder.encode(text[1:]).tobytes())


def test_main_text(spark):
    page = (
        "<html><head><title>T</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>Head</h1>"
        "<p>One &amp;\n two<p>Three <b>four</b><script>x</script></article><div class=comments>me too</div></body>"
    )
    bare = "<body><div class=menu>m</div><div class=box><p>Long text of the page</p></div><footer>f</footer>"
    rows = [(1, "http://a/1", page), (2, "http://a/2", None), (3, None, ""), (4, "http://b/", bare), (5, "http://b/", "<")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        1: "Head One & two Three four", 2: "", 3: "", 4: "Long text of the page", 5: "<"
    }


def main_texts(spark, pages):
    rows = [(i, f"http://host/{i}", page) for i, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found)]


def test_main_text_without_the_texts_of_the_template(spark):
    # Invented pages: a menu and a notice in blocks whose names say nothing, on every page or on some
    pages = [
        f"<body><div class=x1><ul><li><a href=/>Home</a><li>News</ul></div><article class='post-{i}'><p>{words(i * 50, 20)}</p>"
        f"<div class=x2>Read us daily</div>{'<div class=x3>By mail too</div>' * (i % 2)}<p>{words(i * 50 + 20, 20)}</p></article>"
        for i in range(8)
    ]
    assert main_texts(spark, pages) == [words(i * 50, 40) for i in range(8)]
    assert main_texts(spark, [page.replace("article", "div") for page in pages]) == [words(i * 50, 40) for i in range(8)]
    # Copies of one article are not a template
    assert main_texts(spark, [f"<p>{words(0, 40)}</p><p>{i}</p>" for i in range(4)]) == [f"{words(0, 40)} {i}" for i in range(4)]


def test_main_text_in_several_sections(spark):
    sections = "<body><div class=a><h1>Head {0}</h1></div><div class=b><p>{1}</p></div><div class=c><p>End {0}</p></div>"
    pages = [sections.format(i, words(i * 90, 90)) for i in range(4)]
    pages.append(f"<body><div class=b><p>Short</p></div><div class=c><p>{words(900, 30)}</p></div>")
    assert main_texts(spark, pages) == [f"Head {i} {words(i * 90, 90)} End {i}" for i in range(4)] + [f"Short {words(900, 30)}"]


def test_pages_carry_no_more_of_a_template_than_their_own_texts(spark):
    article = "<article class='post-{0}'><p>{1}</p><div class=x2>Read us daily</div></article>"
    rows = [(i, 1, article.format(i, words(i * 50, 20))) for i in range(60)]
    found = page_templates(spark.createDataFrame(rows, "page long, host long, html string")).collect()
    # the slots of the article and of the box, and the text of the box
    assert sorted((r.page, len(r.template)) for r in found) == [(i, 3) for i in range(60)]


def test_main_text_without_telling_names(spark):
    # Invented pages of plain boxes: links that differ from page to page, an advert on most, an article and a footer
    pages = [
        f"<body><div><ul><li><a href=/>{words(i, 3)}</a><li><a href=/>{words(i * 2, 2)}</a></ul></div>"
        f"{f'<div class=c>{words(i * 3, 9)}</div>' * (i % 4 > 0)}"
        f"<div><h1>Head {i}</h1><h2>Summary</h2><p>{words(i * 50, 40)}</p><p>End</p></div><div>&copy; host {words(i * 7, 8)}</div>"
        for i in range(1, 12)
    ]
    expected = [f"Head {i} Summary {words(i * 50, 40)}" for i in range(1, 12)]
    assert main_texts(spark, pages) == expected


def test_chat_markers_in_texts():
    turns = [("user", "<|end|>\n\\<|role|>"), ("assistant", "a <\\|text|> b"), ("", "")]  # made up to look like markers
    text, spans = format_turns(turns)
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in spans] == ["a <\\|text|> b"]
    assert "<|" not in escape("<|<<||>")


def test_best_branch_of_a_reply_tree(spark):
    rows = [  # invented messages; 7 and 8 answer each other
        (1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 3, 1, "assistant", "good", 0.9),
        (1, 4, 3, "user", None, 0.5), (2, 5, 99, "user", "alone", None), (3, 7, 8, "user", "x", 1.0),
        (3, 8, 7, "user", "y", 1.0), (3, 9, 8, "user", "z", 1.0),
    ]
    messages = spark.createDataFrame(rows, "tree long, message long, parent long, role string, text string, score double")
    found = {r.tree: read_turns(r.formatted) for r in format_branches(messages).collect()}
    assert found == {1: [("user", "q"), ("assistant", "good"), ("user", "")], 2: [("user", "alone")]}


def held_out(spark, sf001, label, learn, score):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labelled = documents.select("doc_id", "text").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id")
    model = learn(labelled.where(fold("doc_id", 3) != 1), "doc_id", "text", label)
    odd = score(docs(spark, [None, ""]), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    rows = score(labelled.where(fold("doc_id", 3) == 1), model).join(labelled.select("doc_id", label), "doc_id").collect()
    good, bad = ([r.score for r in rows if r[label] == value] for value in (1, 0))
    return np.mean([a > b for a in good for b in bad])


def test_quality_on_held_out_labels(spark, sf001):
    assert held_out(spark, sf001, "quality", learn_quality, score_quality) > 0.9


def test_toxicity_on_held_out_labels(spark, sf001):
    assert held_out(spark, sf001, "toxic", learn_toxicity, score_toxicity) > 0.85


def test_languages_on_held_out_labels(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    model = learn_languages(documents.where(fold("doc_id", 4) != 2), "doc_id", "text", "lang")
    rows = predict_languages(documents.where(fold("doc_id", 4) == 2), model).join(documents, "doc_id").collect()
    assert np.mean([r.language == r.lang for r in rows]) > 0.97
    assert {r.language for r in predict_languages(docs(spark, [None, "", "12 !", "½ ² ① Ⅷ"]), model).collect()} == {"und"}
