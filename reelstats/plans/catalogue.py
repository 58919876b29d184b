"""Jobs for those who look after the catalogue: searching it, cleaning up its tags, and seeing what a
load would change before it is made."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators import search, spelling, tags
from reelstats.plans import jobs
from reelstats.schemas import MOVIES, RATINGS, TAGS, bind
from reelstats.sources.lines import parse_movie_lines, parse_rating_lines, parse_tag_lines
from reelstats.sources.lookup import lookup, stage_clustered_copy
from reelstats.sources.store import TableStore

WORD_INDEX = "document_words"
INDEX_FACTS = "document_words_facts"
TAG_SPELLINGS = "tag_spellings"


# -- search ---------------------------------------------------------------------------

def _stage_documents(store: TableStore, movies: DataFrame, tag_rows: DataFrame) -> jobs.Staged:
    """Movie documents and the index of their words, which a search reads by word."""
    documents = tags.movie_documents(movies, tag_rows)
    words = search.document_words(movies, tag_rows)
    written = jobs.concurrently(
        {
            "documents": lambda: store.stage(jobs.MOVIE_DOCUMENTS, documents),
            "index": lambda: stage_clustered_copy(store, WORD_INDEX, words, "word", "mid"),
        }
    )
    name, (rels, schema, meta) = written["index"]
    index = store.read_staged(rels, schema)
    sizes = index.groupBy("mid").agg(F.max("len").alias("len"))
    facts = sizes.agg(F.count(F.lit(1)).alias("documents"), F.avg("len").alias("average"))
    return jobs.Staged(
        replace={
            jobs.MOVIE_DOCUMENTS: ([written["documents"]], documents.schema),
            name: (rels, schema),
            INDEX_FACTS: ([store.stage(INDEX_FACTS, facts)], facts.schema),
        },
        meta={name: meta},
    )


def publish_searchable_documents(store: TableStore, movies: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Replace the movie documents and their word index in one commit; returns the documents."""
    _stage_documents(store, bind(movies, MOVIES), bind(tag_rows, TAGS)).commit(store)
    return store.read(jobs.MOVIE_DOCUMENTS)


def search_movies(store: TableStore, searches: Iterable[str], k: int = 10) -> DataFrame:
    """The ``k`` best matching movies for each text: (search, rank, mid, score).

    Only the buckets of the index that can hold the searched words are read. A search without words, or
    whose words no document has, has no rows.
    """
    texts = store.spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string")
    wanted = texts.select("search", F.explode(F.array_distinct(search.words_of(F.col("search")))).alias("word"))
    postings = lookup(store.spark, store, f"{WORD_INDEX}_by_word", wanted.select("word").distinct())
    facts = store.read(INDEX_FACTS).first()
    return search.rank_matches(wanted, postings, facts["documents"], facts["average"] or 1.0, k)


# -- tags -----------------------------------------------------------------------------

def clean_up_tags(store: TableStore) -> DataFrame:
    """Give every stored tag its most used spelling: (tag, kept, rows) for each tag as it was.

    The tags, those lookup copies and movie documents that are made from them, and a kept word index are
    published in one commit. A second run changes nothing.
    """
    since = store.version()
    before = store.read("tags")
    spellings = spelling.common_spellings(before)
    found = store.stage(TAG_SPELLINGS, spellings)
    respelt = spelling.respell(before, store.read_staged([found], spellings.schema))
    rewritten = jobs.Staged({"tags": ([store.stage("tags", respelt)], TAGS)})
    after, movies = store.read_staged(*rewritten.replace["tags"]), store.read("movies")
    if store.exists(INDEX_FACTS):
        derived = _stage_documents(store, movies, after)
    else:
        documents = tags.movie_documents(movies, after)
        derived = jobs.Staged({jobs.MOVIE_DOCUMENTS: ([store.stage(jobs.MOVIE_DOCUMENTS, documents)], documents.schema)})
    derived.replace[TAG_SPELLINGS] = ([found], spellings.schema)
    rewritten.merge(jobs.stage_lookup_copies(store, rewritten)).merge(derived).commit(store, since=since)
    return store.read(TAG_SPELLINGS)


# -- preview --------------------------------------------------------------------------

def _changes(table: str, stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Rows that stay, go and come for each movie, equal rows being paired off one to one."""
    sides = stored.withColumn("side", F.lit(1)).unionByName(loaded.withColumn("side", F.lit(-1)))
    rows = sides.groupBy(*stored.columns).agg(
        F.count_if(F.col("side") == 1).alias("old"), F.count_if(F.col("side") == -1).alias("new")
    )
    return rows.groupBy("mid").agg(
        F.sum(F.least("old", "new")).alias("kept"),
        F.sum(F.greatest(F.col("old") - F.col("new"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("new") - F.col("old"), F.lit(0))).alias("added"),
    ).select(F.lit(table).alias("table"), "mid", "kept", "removed", "added")


def preview_load(
    movies: DataFrame,
    ratings: DataFrame,
    tag_rows: DataFrame,
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    tag_lines: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """What loading the lines would change in the stored tables, without touching them.

    Returns (table, mid, kept, removed, added), and the malformed lines that the load would leave out as
    (input, line). Nulls equal nulls, and NaN equals NaN.
    """
    parsed = (parse_movie_lines(movie_lines), parse_rating_lines(rating_lines), parse_tag_lines(tag_lines))
    stored = {"movies": bind(movies, MOVIES), "ratings": bind(ratings, RATINGS), "tags": bind(tag_rows, TAGS)}
    changes = [_changes(name, rows, new.rows) for (name, rows), new in zip(stored.items(), parsed)]
    return reduce(DataFrame.unionByName, changes), reduce(DataFrame.unionByName, [new.rejects for new in parsed])
