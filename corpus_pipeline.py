"""A training corpus from raw documents: good text, once each, without benchmark items, as subwords.

``STAGES`` are applied in order. Each takes the session, the documents that the stage before it
kept and the folder of the other tables, and returns documents with the same columns; the last one
returns subword ids. Rows that repeat a doc_id are kept or dropped together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.decontamination import benchmark_matches
from reelstats.llm.exact_duplicates import exact_duplicates
from reelstats.llm.groups import shared_folder
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.quality import learn_quality, score_quality
from reelstats.llm.queries import subword_vocabulary, subwords_with_digest


def _with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    listed = ids.select(F.col("doc_id").alias("listed_id")).distinct()
    return docs.join(listed, docs["doc_id"].eqNullSafe(listed["listed_id"]), how)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier learned from the labels does not reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = learn_quality(docs.select("doc_id", "text").join(labels, "doc_id"), "doc_id", "text", "label")
    return _with_ids(docs, score_quality(docs, model).where("score < 0.5"), "left_anti")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return _with_ids(docs, exact_duplicates(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group that shares four fifths of its five-word shingles."""
    return _with_ids(docs, near_duplicates(docs, words=5, percent=80).where("kept"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no benchmark item is found."""
    return _with_ids(docs, benchmark_matches(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), "left_anti")


def to_subwords(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as subword ids, with a digest of the text that they decode to."""
    return subwords_with_digest(docs, subword_vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark items", drop_benchmark_documents),
    ("subwords", to_subwords),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``.

    What each stage keeps is stored in a new folder below the session's shared one and read from
    there by the next, so a lost executor costs no more than the stage at hand.
    """
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
