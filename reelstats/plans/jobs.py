"""Writing jobs over a table store: load, statistics refresh, enrichment, keyed upsert,
tag append and incremental per-movie totals.

Each job stages every output in fresh data directories and publishes them with one
manifest commit, so a failure at any point leaves the previous tables readable and a rerun
produces the same tables as one clean run. Returned summaries are lazy DataFrames computed
from the stored tables.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.time import year_month
from reelstats.operators import genres, tags, upsert
from reelstats.operators.merge import merge_by_key
from reelstats.operators.stats import mean_of_sums, score_sums
from reelstats.schemas import GENRE_LABELS, MOVIES, RATINGS, TAGS, bind
from reelstats.sources.lines import (
    LOADED,
    Parsed,
    parse_movie_lines,
    parse_rating_lines,
    parse_tag_lines,
)
from reelstats.sources.lookup import stage_clustered_copy
from reelstats.sources.store import TableStore

REJECTED_LINES = "rejected_lines"
REJECTED_CHANGES = "rejected_changes"
REJECTS_SCHEMA = T.StructType(
    [T.StructField("input", T.StringType()), T.StructField("line", T.StringType())]
)

# Lookup copies kept with every load: (table, key, second column that splits a hot key).
LOOKUP_COPIES = (
    ("movies", "mid", "name"),
    ("ratings", "mid", "uid"),
    ("ratings", "uid", "mid"),
    ("tags", "mid", "uid"),
    ("tags", "uid", "mid"),
)

STATISTICS_TABLES = (
    "rate_more_movies",
    "rate_more_recently_movies",
    "average_movies",
    "genres_top_movies",
)


@dataclass
class Staged:
    """Outputs written but not yet published."""

    replace: dict[str, tuple[list[str], T.StructType]] = field(default_factory=dict)
    append: dict[str, tuple[list[str], T.StructType]] = field(default_factory=dict)
    counts: list[DataFrame] = field(default_factory=list)
    meta: dict[str, dict] = field(default_factory=dict)

    def merge(self, other: Staged) -> Staged:
        return Staged(
            {**self.replace, **other.replace},
            {**self.append, **other.append},
            self.counts + other.counts,
            {**self.meta, **other.meta},
        )

    def commit(self, store: TableStore, batches: Mapping[str, str] | None = None, since: int | None = None) -> int:
        return store.commit(replace=self.replace, append=self.append, batches=batches, meta=self.meta, since=since)


def concurrently(tasks: Mapping[str, Callable[[], object]], workers: int = 8) -> dict[str, object]:
    """Run independent Spark actions (such as writes of different tables) as concurrent
    jobs from driver threads, so small jobs share the cluster instead of queueing. The
    first failure is raised after all have finished."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        wait(list(futures.values()))
    return {name: f.result() for name, f in futures.items()}


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


# -- load -----------------------------------------------------------------------------

def _stage_parsed(store: TableStore, table: str, parsed: Parsed) -> tuple[str, DataFrame]:
    """Write one parse of the raw lines, split by status, in a single pass over the text.

    Returns the staged directory and a lazy ``(table, loaded, rejected)`` count row.
    """
    rel = store.stage(table, parsed.both, partition_by=["status"])
    # status is a folder name; a declared schema also covers an input without any line
    statuses = store.spark.read.schema("status string").parquet(store.absolute(rel))
    counts = statuses.agg(
        F.count(F.when(F.col("status") == LOADED, 1)).alias("loaded"),
        F.count(F.when(F.col("status") != LOADED, 1)).alias("rejected"),
    ).select(F.lit(table).alias("table"), "loaded", "rejected")
    return rel, counts


def ingest(store: TableStore, table: str, lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse raw lines into the stored ``table``, and malformed ones into the quarantine, in one pass.

    In strict mode a malformed line fails the write, and nothing is published.
    """
    parse, schema = {
        "movies": (parse_movie_lines, MOVIES),
        "ratings": (parse_rating_lines, RATINGS),
        "tags": (parse_tag_lines, TAGS),
    }[table]
    rel = store.stage(table, parse(lines, strict).both, partition_by=["status"])
    store.commit(
        replace={
            table: ([f"{rel}/status={LOADED}"], schema),
            REJECTED_LINES: ([f"{rel}/status=rejected"], REJECTS_SCHEMA),
        }
    )
    return store.read(table)


def stage_load(
    store: TableStore,
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    tag_lines: DataFrame,
    strict: bool = False,
    with_copies: bool = True,
) -> Staged:
    """Parse and write the three raw inputs, their quarantine and their lookup copies.

    In strict mode the first malformed line fails the write, before anything is published.
    """
    parsed = {
        "movies": (parse_movie_lines(movie_lines, strict), MOVIES),
        "ratings": (parse_rating_lines(rating_lines, strict), RATINGS),
        "tags": (parse_tag_lines(tag_lines, strict), TAGS),
    }
    staged = Staged()
    rejects = []
    written = concurrently(
        {table: (lambda t=table, p=p: _stage_parsed(store, t, p)) for table, (p, _) in parsed.items()}
    )
    for table, (_, schema) in parsed.items():
        rel, counts = written[table]
        staged.replace[table] = ([f"{rel}/status={LOADED}"], schema)
        rejects.append(f"{rel}/status=rejected")
        staged.counts.append(counts)
    staged.replace[REJECTED_LINES] = (rejects, REJECTS_SCHEMA)
    if with_copies:
        staged = staged.merge(stage_lookup_copies(store, staged))
    return staged


def stage_lookup_copies(store: TableStore, loaded: Staged) -> Staged:
    """Write the key-clustered lookup copies of those of movies, ratings and tags that are staged."""
    staged = Staged()

    def copy(table: str, key: str, split_by: str):
        rels, schema = loaded.replace[table]
        return stage_clustered_copy(store, table, store.read_staged(rels, schema), key, split_by)

    copies = concurrently(
        {f"{t}/{k}": (lambda t=t, k=k, b=b: copy(t, k, b)) for t, k, b in LOOKUP_COPIES if t in loaded.replace}
    )
    for name, (rels, copy_schema, facts) in copies.values():
        staged.replace[name] = (rels, copy_schema)
        staged.meta[name] = facts
    return staged


def load(
    store: TableStore,
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    tag_lines: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Load raw lines into the stored ``movies``, ``ratings`` and ``tags`` tables, replacing
    the previous load in one commit. Returns ``(table, loaded, rejected)``."""
    staged = stage_load(store, movie_lines, rating_lines, tag_lines, strict)
    staged.commit(store)
    return _union_all(staged.counts)


# -- statistics -----------------------------------------------------------------------

def movie_month_parts(ratings: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per movie and month: rows (``count``), sum of non-null scores and their number.

    The monthly counts are a projection of it, and per-movie counts and averages are sums
    over its months, so all four statistics come from one scan and one shuffle of ratings.
    """
    return (
        ratings.select("mid", year_month(F.col("timestamp"), zone).alias("yearmonth"), "score")
        .groupBy("mid", "yearmonth")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum("score").alias("total"),
            F.count("score").alias("scored"),
        )
    )


MONTHLY_SCHEMA = T.StructType(
    [
        T.StructField("mid", T.LongType()),
        T.StructField("count", T.LongType()),
        T.StructField("yearmonth", T.IntegerType()),
    ]
)


def stage_statistics(
    store: TableStore,
    movies: DataFrame,
    ratings: DataFrame,
    zone: str = "UTC",
    labels: Sequence[str] = GENRE_LABELS,
    k: int = 10,
) -> Staged:
    """Write the four statistics tables without publishing them.

    Ratings are scanned and shuffled once, into per-(movie, month) partial sums.
    """
    return stage_statistics_of_parts(store, movies, movie_month_parts(bind(ratings, RATINGS), zone), labels, k)


def stage_statistics_of_parts(
    store: TableStore,
    movies: DataFrame,
    month_parts: DataFrame,
    labels: Sequence[str] = GENRE_LABELS,
    k: int = 10,
) -> Staged:
    """Write the four statistics tables from partial sums per movie and month.

    The written sums are themselves the monthly-count result (read through its declared columns).
    Per-movie totals are summed from them, written once, and shared by the count, average
    and leaderboard results.
    """
    spark = store.spark
    parts_rel = store.stage("rate_more_recently_movies", month_parts)
    parts = spark.read.parquet(store.absolute(parts_rel))
    per_movie = parts.groupBy("mid").agg(
        F.sum("count").cast("bigint").alias("cnt"),
        F.sum("total").alias("total"),
        F.sum("scored").cast("bigint").alias("scored"),
    ).select("mid", "cnt", mean_of_sums().alias("avg"))
    totals_rel = store.stage("movie_count_and_average", per_movie)
    totals = spark.read.parquet(store.absolute(totals_rel))
    averages = totals.select("mid", "avg")
    top = genres.nest_leaderboard(
        genres.rank_genre_matches(
            genres.labelled_scores(bind(movies, MOVIES), averages, labels), k
        )
    )
    staged = Staged()
    staged.replace["rate_more_recently_movies"] = ([parts_rel], MONTHLY_SCHEMA)
    staged.replace["movie_count_and_average"] = ([totals_rel], per_movie.schema)
    results = {
        "rate_more_movies": totals.select("mid", "cnt"),
        "average_movies": averages,
        "genres_top_movies": top,
    }
    written = concurrently({name: (lambda n=name, df=df: store.stage(n, df)) for name, df in results.items()})
    for name, df in results.items():
        staged.replace[name] = ([written[name]], df.schema)
    return staged


def table_counts(
    store: TableStore, names: Sequence[str], label: str = "result", count: str = "rows"
) -> DataFrame:
    """``(name, row count)`` of stored tables, as a lazy DataFrame."""
    return _union_all(
        [
            store.read(n).agg(F.count(F.lit(1)).alias(count)).select(F.lit(n).alias(label), count)
            for n in names
        ]
    )


def refresh_statistics(
    store: TableStore, movies: DataFrame, ratings: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """Recompute and replace the four statistics tables; returns ``(result, rows)``."""
    stage_statistics(store, movies, ratings, zone).commit(store)
    return table_counts(store, STATISTICS_TABLES)


def full_refresh(
    store: TableStore,
    movie_lines: DataFrame,
    rating_lines: DataFrame,
    tag_lines: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Load the raw files, then recompute the statistics from the loaded rows; the seven
    tables are published in one commit. Returns ``(table, rows)``."""
    loaded = stage_load(store, movie_lines, rating_lines, tag_lines, strict, with_copies=False)

    def staged_table(name: str) -> DataFrame:
        return store.read_staged(*loaded.replace[name])

    # lookup copies and statistics both read only the staged tables: run them together
    parts = concurrently(
        {
            "copies": lambda: stage_lookup_copies(store, loaded),
            "statistics": lambda: stage_statistics(store, staged_table("movies"), staged_table("ratings")),
        }
    )
    loaded.merge(parts["copies"]).merge(parts["statistics"]).commit(store)
    return table_counts(store, ("movies", "ratings", "tags") + STATISTICS_TABLES, "table")


# -- documents ------------------------------------------------------------------------

MOVIE_DOCUMENTS = "movie_documents"


def publish_movie_documents(store: TableStore, movies: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Replace the movie document snapshot: one document per mid with its tag summary."""
    docs = tags.movie_documents(bind(movies, MOVIES), bind(tag_rows, TAGS))
    return store.replace(MOVIE_DOCUMENTS, docs)


def apply_movie_changes(
    store: TableStore, changes: DataFrame, name: str = MOVIE_DOCUMENTS
) -> DataFrame:
    """Apply a batch of keyed movie changes to the stored documents: per mid the change
    with the greatest ``seq`` replaces the document whole; changes without a mid are
    quarantined. Applying the same batch again changes nothing.

    Documents published with a tag summary keep one: that of the stored tags, or where tags are not
    stored, the one they had."""
    since = store.version()
    valid, rejected = upsert.split_null_keys(changes, "mid")
    current = store.read(name)
    updated = upsert.upsert(current.select(*MOVIES.names), valid, "mid", "seq")
    if "tags" in current.columns:
        summaries = tags.movie_tag_summary(store.read("tags")) if store.exists("tags") else current.select("mid", "tags")
        updated = updated.join(summaries, "mid", "left")
    rel = store.stage(name, updated)
    rejects = rejected.select(F.lit("movie_updates").alias("input"), F.to_json(F.struct("*")).alias("line"))
    rej_rel = store.stage(REJECTED_CHANGES, rejects)
    store.commit(
        replace={name: ([rel], updated.schema)},
        append={REJECTED_CHANGES: ([rej_rel], REJECTS_SCHEMA)},
        since=since,
    )
    return store.read(name)


# -- append ---------------------------------------------------------------------------

def append_tag_lines(store: TableStore, tag_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Append parsed tag lines to the stored ``tags`` table (no key check, no dedup);
    malformed lines go to the quarantine in the same commit."""
    parsed = parse_tag_lines(tag_lines, strict)
    rel = store.stage("tags", parsed.both, partition_by=["status"])
    store.commit(
        append={
            "tags": ([f"{rel}/status={LOADED}"], TAGS),
            REJECTED_LINES: ([f"{rel}/status=rejected"], REJECTS_SCHEMA),
        }
    )
    return store.read("tags")


# -- incremental totals -----------------------------------------------------------------

MOVIE_TOTALS = "movie_totals"


def build_movie_totals(store: TableStore, ratings: DataFrame) -> DataFrame:
    return store.replace(MOVIE_TOTALS, score_sums(bind(ratings, RATINGS), ["mid"]))


def fold_rating_batch(store: TableStore, rating_lines: DataFrame, batch_id: str) -> DataFrame:
    """Fold a batch of raw rating lines into the stored per-movie totals.

    The batch is parsed and reduced to one row per movie; only those movies' totals change.
    The batch id is recorded in the same commit, so folding it again changes nothing.
    """
    since = store.version()
    if batch_id not in store.applied_batches(MOVIE_TOTALS):
        parsed = parse_rating_lines(rating_lines)
        written = concurrently(
            {
                "delta": lambda: store.stage(f"{MOVIE_TOTALS}_batch", score_sums(parsed.rows, ["mid"])),
                "rejects": lambda: store.stage(REJECTED_LINES, parsed.rejects),
            }
        )
        delta = store.spark.read.parquet(store.absolute(written["delta"]))
        rej_rel = written["rejects"]
        merged = merge_by_key(
            store.read(MOVIE_TOTALS),
            delta,
            ["mid"],
            [
                F.sum("cnt").cast("bigint").alias("cnt"),
                F.sum("total").alias("total"),
                F.sum("scored").cast("bigint").alias("scored"),
            ],
        )
        rel = store.stage(MOVIE_TOTALS, merged)
        store.commit(
            replace={MOVIE_TOTALS: ([rel], merged.schema)},
            append={REJECTED_LINES: ([rej_rel], REJECTS_SCHEMA)},
            batches={MOVIE_TOTALS: batch_id},
            since=since,
        )
    return movie_totals_view(store)


def movie_totals_view(store: TableStore) -> DataFrame:
    totals = store.read(MOVIE_TOTALS)
    return totals.select("mid", "cnt", mean_of_sums().alias("avg"))


def new_store(spark: SparkSession, name: str) -> TableStore:
    from reelstats.plans.workspace import new_store_root

    return TableStore(spark, new_store_root(spark, name))
