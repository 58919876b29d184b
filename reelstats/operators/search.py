"""Words of movie documents and how well documents match a text search.

A document's score is the Okapi BM25 sum over the searched words it holds: rare words count more,
repeats count less each time, and long documents need more of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.topk import top_k

SEARCHED_COLUMNS = ("name", "describe", "actors", "directors")
SATURATION = 1.2  # how soon further repeats of a word stop to count
LENGTH_WEIGHT = 0.75  # of a document's length against the average


def words_of(text: Column) -> Column:
    """The longest runs of letters, marks and digits of a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}\p{N}]+)")), F.lower)


def document_words(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """(mid, word, tf, len) for each word of a movie's texts and tags; ``len`` counts all of its words.

    Values that a movie repeats in a column, or users in their tags, count once. A movie without any
    word has one row with a null word, so that it counts as a document. Rows without a mid and tags of
    unknown movies are left out.
    """
    known = movies.where("mid IS NOT NULL")
    texts = F.array(*[F.struct(F.lit(name).alias("part"), F.col(name).alias("value")) for name in SEARCHED_COLUMNS])
    of_known = tags.join(known.select("mid").distinct(), "mid", "left_semi")
    tag_values = of_known.select("mid", F.lit("tag").alias("part"), F.col("tag").alias("value"))
    counts = (
        known.select("mid", F.inline(texts))
        .unionByName(tag_values)
        .distinct()
        .select("mid", F.explode_outer(words_of(F.col("value"))).alias("word"))
        .groupBy("mid", "word")
        .agg(F.count("word").alias("tf"))
    )
    sizes = counts.groupBy("mid").agg(F.sum("tf").alias("len"))
    return counts.join(sizes, "mid").where("word IS NOT NULL OR len = 0").select("mid", "word", "tf", "len")


def rank_matches(searches: DataFrame, postings: DataFrame, documents: int, average: float, k: int = 10) -> DataFrame:
    """(search, rank, mid, score): the ``k`` best documents for each search, the smaller mid first on ties.

    ``searches`` has (search, word) rows and ``postings`` those of the index for these words.
    """
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (documents - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("len") / F.lit(average)
    weight = rarity * (SATURATION + 1) * F.col("tf") / (F.col("tf") + SATURATION * length)
    scores = (
        postings.join(searches.join(holders, "word"), "word")
        .groupBy("search", "mid")
        .agg(F.round(F.sum(weight), 6).alias("score"))
    )
    return top_k(scores, ["search"], [F.desc("score"), F.asc("mid")], k).select("search", "rank", "mid", "score")
