"""Each operator of this package applied to its whole table, with digests of what it made.

Every function takes the session and the folder that holds the tables as Parquet.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.llm.chat import format_branches, read_turns, unescape
from reelstats.llm.decontamination import benchmark_matches
from reelstats.llm.exact_duplicates import exact_duplicates
from reelstats.llm.hard_negatives import hard_negatives
from reelstats.llm.labelled import fold
from reelstats.llm.languages import learn_languages, predict_languages
from reelstats.llm.line_duplicates import drop_common_lines
from reelstats.llm.main_text import extract_main_text
from reelstats.llm.near_duplicates import near_duplicates
from reelstats.llm.quality import learn_quality, score_quality
from reelstats.llm.subwords import Vocabulary, decode, encode
from reelstats.llm.token_counts import BytePairs, count_tokens
from reelstats.llm.toxicity import learn_toxicity, score_toxicity
from reelstats.llm.vectors import is_usable
from reelstats.llm.whitening import identity_error, learn_whitening, squared_deviation, whiten


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts, of which the largest doc_id is kept."""
    groups = exact_duplicates(_table(spark, tables_dir, "documents"))
    return groups.withColumn("text_sha256", F.lower(F.hex("text_hash"))).drop("text_hash")


EXACT_DUPLICATE_DOCUMENTS_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM hashed WINDOW same AS (PARTITION BY text_sha256)
"""


def documents_without_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document less the lines that ten documents or more share, as a digest."""
    cleaned = drop_common_lines(_table(spark, tables_dir, "documents"), min_docs=10, min_chars=1)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


DOCUMENTS_WITHOUT_COMMON_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS position, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
common AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE key IN (FROM common)) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (WHERE key NOT IN (FROM common)), '')) AS kept_sha256
FROM keyed GROUP BY doc_id
"""


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its component of texts that share 85 % of their three-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words=3, percent=85)


def benchmark_items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every find of a benchmark item in a document, by shingles of five words."""
    return benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def _training_rows(spark: SparkSession, tables_dir: str, held_out_fold: int, folds: int) -> DataFrame:
    """Labelled documents outside the held-out fold."""
    labels = _table(spark, tables_dir, "labels").where(fold("doc_id", folds) != held_out_fold)
    return _table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id")


def _predictions(scored: DataFrame, least: float) -> DataFrame:
    return scored.select(
        "doc_id",
        (fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= least).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of two folds in three."""
    model = learn_quality(_training_rows(spark, tables_dir, 1, 3), "doc_id", "text", "quality")
    return _predictions(score_quality(_table(spark, tables_dir, "documents"), model), 0.5)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two folds in three."""
    weights = learn_toxicity(_training_rows(spark, tables_dir, 1, 3), "doc_id", "text", "toxic")
    return _predictions(score_toxicity(_table(spark, tables_dir, "documents"), weights), 0.7)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) formatted for training, read back and digested.

    Every row answers the one before it, by turn; rows that share a turn follow one another by
    role and text.
    """
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    message, parent = (F.struct("conv_id", (F.col("place") - back).alias("place")) for back in (0, 1))
    messages = conversations.withColumn("place", F.row_number().over(by_turn)).select(
        F.col("conv_id").alias("tree"),
        message.alias("message"),
        F.when(F.col("place") > 1, parent).alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch["tree"], batch["formatted"], batch["loss_spans"]):
                turns = read_turns(text)
                learned = "".join(unescape(text[span["start"] : span["end"]]) for span in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((conv_id, len(turns), _sha256(said), len(learned), _sha256(learned), len(text)))
            yield pd.DataFrame(rows, columns=[part.split()[0] for part in columns.split(", ")])

    columns = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return format_branches(messages).mapInPandas(digest, columns)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    return extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three folds in four."""
    documents = _table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    model = learn_languages(documents.where(~held_out), "doc_id", "text", "lang")
    predicted = predict_languages(documents, model)
    return predicted.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def subword_vocabulary(model_file: str | None = None) -> Vocabulary:
    """The vocabulary in ``model_file``, by default the one in the folder named by TOKENIZER_DIR."""
    return Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def subwords_with_digest(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Documents as subword ids, with length and digest of the text that they decode to."""
    return decode(encode(docs, vocabulary), vocabulary).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def document_subwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded as subwords and decoded again."""
    return subwords_with_digest(_table(spark, tables_dir, "documents"), subword_vocabulary())


def anchor_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding among all embeddings, scored in steps of 1/256.

    Every seventh label is moved on by one, as wrong labels are what negatives have to stand out from.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    embeddings = _table(spark, tables_dir, "embeddings").where(is_usable(F.col("embedding")))
    rows = embeddings.select("vec_id", moved.alias("label"), steps.alias("steps"))
    return hard_negatives(rows, F.col("vec_id") % 100 == 0, "vec_id", "label", "steps")


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """The length of every document in bytes and tokens, and whether it exceeds ``limit`` tokens."""
    vocabulary = BytePairs.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = count_tokens(_table(spark, tables_dir, "documents"), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def whitened_embeddings(spark: SparkSession, tables_dir: str, most: int = 32) -> DataFrame:
    """Every usable embedding on each of the first ``most`` whitened components, one row for each.

    Entries are taken in steps of 1/64 from an offset, as stored by integer quantisation.
    """
    embeddings = _table(spark, tables_dir, "embeddings").where(is_usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    vectors = embeddings.select("vec_id", steps.alias("vector"))
    model = learn_whitening(vectors, most=most)
    whitened = whiten(vectors, model)
    explained = F.array(*[F.lit(float(share)) for share in model.variances / (model.total_variance or 1.0)])
    rows = whitened.select("vec_id", squared_deviation(F.col("vector"), model).alias("deviation"), "whitened")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).cast("double").alias("explained"),
        F.lit(identity_error(whitened, model.count)).alias("identity_error"),
    )
