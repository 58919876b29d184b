"""Streaming jobs over a directory of input tables.

Each function streams one input table (``<dir>/<name>.parquet``) through a Structured
Streaming query into a fresh table store, runs until all available input is processed
(``availableNow``), and returns the stored result. Ingestion writes through Spark's Parquet
file sink; result streams fold micro-batches into the store (``streaming.folds``). The same
code runs continuously with a processing-time trigger on a folder that receives new files.
The ``*_SQL`` constants state each final result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.plans import jobs as batch_jobs
from reelstats.plans import reports, runs
from reelstats.schemas import MOVIES, RATINGS, SCHEMAS, TAGS
from reelstats.sources.lines import LOADED, REJECTED, parse_movie_lines, parse_rating_lines, parse_tag_lines
from reelstats.sources.read import read_table, table_path
from reelstats.sources.store import TableStore
from reelstats.streaming import core, folds

STATISTICS_TABLES = batch_jobs.STATISTICS_TABLES


def _setup(spark: SparkSession, name: str) -> tuple[TableStore, str]:
    store = batch_jobs.new_store(spark, f"stream-{name}")
    return store, f"{store.root}/_checkpoints/{name}"


def _stream(spark: SparkSession, tables_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    return core.table_stream(spark, table_path(tables_dir, table), SCHEMAS[table], max_files)


def stream_fold(
    spark: SparkSession,
    source: DataFrame,
    store: TableStore,
    checkpoint: str,
    stream: str,
    fold,
    available_now: bool = True,
):
    process = core.exactly_once(store, stream, fold)
    return core.run(source, process, checkpoint, available_now=available_now)


# -- ingestion ------------------------------------------------------------------------

def ingest_stream(lines: DataFrame, table: str, sink: str, checkpoint: str, available_now: bool = True):
    """Parse a stream of raw lines into ``sink``, a Parquet folder partitioned by
    ``status``: well-formed rows under ``status=loaded``, malformed lines with their input
    name under ``status=rejected``.

    Spark's file sink commits each micro-batch's files through its own log in the sink
    folder, so after a stop and restart every line is stored exactly once; readers of the
    folder see only committed files.
    """
    parser = {"movies": parse_movie_lines, "ratings": parse_rating_lines, "tags": parse_tag_lines}[table]
    query = (
        parser(lines).both.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("status")
        .option("checkpointLocation", checkpoint)
    )
    query = query.trigger(availableNow=True) if available_now else query
    started = query.start(sink)
    if available_now:
        started.awaitTermination()
    return started


def ingested(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The well-formed rows stored by ``ingest_stream`` (read through the sink's log)."""
    return spark.read.parquet(sink).filter(F.col("status") == LOADED).select(*schema.names)


def ingest_rejects(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).filter(F.col("status") == REJECTED).select("input", "line")


def stream_ingest_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse arriving '^'-delimited movie lines into the stored movies table."""
    store, checkpoint = _setup(spark, "ingest-movies")
    sink = f"{store.root}/movies"
    ingest_stream(_stream(spark, tables_dir, "movie_lines"), "movies", sink, checkpoint)
    return ingested(spark, sink, MOVIES)


STREAM_INGEST_MOVIES_SQL = reports.INGEST_MOVIES_SQL


def stream_ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse arriving rating lines into the stored ratings table."""
    store, checkpoint = _setup(spark, "ingest-ratings")
    sink = f"{store.root}/ratings"
    ingest_stream(_stream(spark, tables_dir, "rating_lines"), "ratings", sink, checkpoint)
    return ingested(spark, sink, RATINGS)


STREAM_INGEST_RATINGS_SQL = reports.INGEST_RATINGS_SQL


def stream_ingest_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse arriving tag lines into the stored tags table."""
    store, checkpoint = _setup(spark, "ingest-tags")
    sink = f"{store.root}/tags"
    ingest_stream(_stream(spark, tables_dir, "tag_lines"), "tags", sink, checkpoint)
    return ingested(spark, sink, TAGS)


STREAM_INGEST_TAGS_SQL = reports.INGEST_TAGS_SQL


# -- statistics -----------------------------------------------------------------------

def stream_rate_more_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per movie kept current as ratings arrive."""
    store, checkpoint = _setup(spark, "rate-more-movies")
    stream_fold(spark, _stream(spark, tables_dir, "ratings"), store, checkpoint, "rate-more-movies",
                lambda batch, _: folds.rate_more_movies(store, batch))
    return store.read("rate_more_movies")


STREAM_RATE_MORE_MOVIES_SQL = reports.RATE_MORE_MOVIES_SQL


def stream_average_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean score per movie kept current as ratings arrive."""
    store, checkpoint = _setup(spark, "average-movies")
    stream_fold(spark, _stream(spark, tables_dir, "ratings"), store, checkpoint, "average-movies",
                lambda batch, _: folds.average_movies(store, batch))
    return store.read("average_movies")


STREAM_AVERAGE_MOVIES_SQL = reports.AVERAGE_MOVIES_SQL


def stream_rate_more_recently_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per movie and UTC month kept current; late rows count in their own month."""
    store, checkpoint = _setup(spark, "monthly")
    stream_fold(spark, _stream(spark, tables_dir, "ratings"), store, checkpoint, "monthly",
                lambda batch, _: folds.fold_monthly_counts(store, batch))
    return store.read("rate_more_recently_movies")


STREAM_RATE_MORE_RECENTLY_MOVIES_SQL = reports.RATE_MORE_RECENTLY_MOVIES_SQL


def stream_genre_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten movies per genre label, replaced after each micro-batch of ratings; the
    catalogue is a fixed table."""
    store, checkpoint = _setup(spark, "leaderboard")
    movies = read_table(spark, tables_dir, "movies")
    stream_fold(spark, _stream(spark, tables_dir, "ratings"), store, checkpoint, "leaderboard",
                lambda batch, _: folds.genre_leaderboard(store, batch, movies))
    return store.read("genre_leaderboard")


STREAM_GENRE_LEADERBOARD_SQL = reports.GENRE_LEADERBOARD_SQL


def stream_statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four statistics tables kept current as ratings arrive; returns
    ``(result, rows)`` of the final tables."""
    store, checkpoint = _setup(spark, "statistics")
    movies = read_table(spark, tables_dir, "movies")
    stream_fold(spark, _stream(spark, tables_dir, "ratings"), store, checkpoint, "statistics",
                lambda batch, _: folds.statistics(store, batch, movies))
    return batch_jobs.table_counts(store, STATISTICS_TABLES)


STREAM_STATISTICS_JOB_SQL = runs.STATISTICS_JOB_SQL


# -- tags and documents ---------------------------------------------------------------

def stream_movie_tag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each movie's distinct-tag summary kept current as tags arrive."""
    store, checkpoint = _setup(spark, "tag-summary")
    stream_fold(spark, _stream(spark, tables_dir, "tags"), store, checkpoint, "tag-summary",
                lambda batch, _: folds.movie_tag_summary(store, batch))
    return store.read("movie_tag_summary")


STREAM_MOVIE_TAG_SUMMARY_SQL = reports.MOVIE_TAG_SUMMARY_SQL


def seed_documents(store: TableStore, movies: DataFrame) -> None:
    """Store the catalogue as the initial documents, with no change number yet."""
    docs = movies.withColumn("seq", F.lit(None).cast(T.LongType()))
    store.replace(folds.DOCUMENTS, docs)


def stream_movie_document_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply arriving movie changes to the stored documents, latest change per mid
    winning; returns the documents."""
    store, checkpoint = _setup(spark, "documents")
    seed_documents(store, read_table(spark, tables_dir, "movies"))
    stream_fold(spark, _stream(spark, tables_dir, "movie_updates"), store, checkpoint, "documents",
                lambda batch, _: folds.movie_document_upsert(store, batch))
    return store.read(folds.DOCUMENTS).drop("seq")


STREAM_MOVIE_DOCUMENT_UPSERT_SQL = runs.MOVIE_DOCUMENT_UPSERT_SQL


# -- watermarked monthly counts ---------------------------------------------------------

def stream_monthly_counts_watermarked(spark: SparkSession, tables_dir: str, lateness_days: int = 7) -> DataFrame:
    """Ratings per movie and UTC month over a stream, each month closed ``lateness_days`` after
    its end and later ratings for it dropped; returns the closed months."""
    store, checkpoint = _setup(spark, "monthly-watermarked")
    stream_fold(spark, _stream(spark, tables_dir, "ratings"), store, checkpoint, "monthly-watermarked",
                lambda batch, _: folds.open_monthly_counts(store, batch, lateness_days))
    return folds.closed_monthly_counts(store)
