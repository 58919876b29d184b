"""Near duplicates against an exact search over all pairs, and in buckets of very many copies."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from reelstats.llm import near_duplicates as near
from reelstats.llm import queries


def components_by_hand(texts, words, percent):
    """(set size, smallest id reachable) of each document, by counting what every pair shares."""
    sets, having = {}, defaultdict(list)
    for doc, text in texts.items():
        lowered = re.sub("[A-Z]+", lambda found: found[0].lower(), text or "")
        parts = re.findall(r"[^\x20\x09-\x0D]+", lowered)
        sets[doc] = {tuple(parts[i : i + words]) for i in range(max(len(parts) - words + 1, min(len(parts), 1)))}
        for shingle in sets[doc]:
            having[shingle].append(doc)
    shared = Counter(pair for docs in having.values() for pair in combinations(sorted(docs), 2))
    parent = {doc: doc for doc in texts}

    def root(doc):
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for (a, b), common in shared.items():
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {doc: (len(sets[doc]), root(doc)) for doc in texts}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_link_of_an_exact_search_is_found(spark, tables, request):
    folder = request.getfixturevalue(tables)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.near_duplicate_documents(spark, folder).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components_by_hand(texts, 3, 85)


def test_strays_meet_a_large_bucket_once(spark):
    linked, strays = 5000, 3
    rows = [(1, 0, i, 0 if i <= linked else i) for i in range(linked + strays + 1)]
    finished = [(2, 0, i, 0) for i in range(900)] + [(3, 5, 5, 5), (3, 5, 6, 6)]  # the hub has met them all
    dealt = near._deal(spark.createDataFrame(rows + finished, "bucket long, hub long, id long, joined long")).toPandas()
    assert set(dealt["bucket"]) == {1}
    blocks = -(-linked // near.BLOCK)
    assert len(dealt) == linked + strays * (blocks + 1)
    assert dealt.groupby("cell").size().max() < 2 * near.BLOCK
    together = dealt.merge(dealt, on="cell")
    met = set(map(tuple, together[["id_x", "id_y"]].to_numpy().tolist()))
    assert all((stray, other) in met for stray in range(linked + 1, linked + 4) for other in range(1, linked + 4))


def test_links_that_bypass_the_hub_of_very_many_copies(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 40)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words)]
    texts += [" ".join(words[:-1] + [f"own{i}"]) for i in range(150)]  # near copies of the first
    texts += [" ".join(words[7:-1] + ["own3"] + [f"more{i}" for i in range(n)]) for n in (5, 9, 12, 15)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near.near_duplicates(table, words=3, percent=90).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components_by_hand(dict(enumerate(texts)), 3, 90)
