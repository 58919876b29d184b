"""Keeping stored tables and all that is derived from them up to date: daily deliveries, and users
who want to be forgotten.

Both jobs write everything first and publish it in one commit, so a failed run changes nothing and
can be repeated. They refuse to replace a table that someone else has changed meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.functions.time import year_month
from reelstats.operators import tags, upsert
from reelstats.plans import jobs
from reelstats.schemas import MOVIES, RATINGS, TAGS
from reelstats.sources.lines import LOADED, parse_rating_lines, parse_tag_lines
from reelstats.sources.lookup import BUCKET, clustered, clustered_copy_name
from reelstats.sources.store import TableStore

DELIVERIES = "deliveries"  # one row for each that was applied
ERASURE = "last_erasure"
PARTS_AT_ONCE = 1_000_000  # sums and ratings that one task adds up
MONTH_PARTS = T.StructType(
    [*jobs.MONTHLY_SCHEMA.fields, T.StructField("total", T.DoubleType()), T.StructField("scored", T.LongType())]
)


def _with_mids(rows: DataFrame, mids: DataFrame, how: str) -> DataFrame:
    return rows.join(mids, "mid", how)


def _updated_documents(store: TableStore, movies: DataFrame, all_tags: DataFrame, touched: DataFrame) -> DataFrame:
    """Movie documents made anew for the touched mids; the others stay as they are stored."""
    if not store.exists(jobs.MOVIE_DOCUMENTS):
        return tags.movie_documents(movies, all_tags)
    renewed = tags.movie_documents(_with_mids(movies, touched, "left_semi"), _with_mids(all_tags, touched, "left_semi"))
    return _with_mids(store.read(jobs.MOVIE_DOCUMENTS), touched, "left_anti").unionByName(renewed)


def _updated_month_parts(store: TableStore, new_ratings: DataFrame) -> DataFrame:
    """The stored sums per movie and month with new ratings added.

    The number of partitions follows the number of rows, so a task never sums up many groups at once.
    """
    if not store.exists("rate_more_recently_movies"):
        return jobs.movie_month_parts(store.read("ratings").unionByName(new_ratings))
    stored = store.spark.read.schema(MONTH_PARTS).parquet(*store.paths("rate_more_recently_movies"))
    added = new_ratings.select(
        "mid", year_month(F.col("timestamp")).alias("yearmonth"), F.lit(1).cast("bigint").alias("count"),
        F.col("score").alias("total"), F.col("score").isNotNull().cast("bigint").alias("scored"),
    )
    partitions = 1 + (stored.count() + new_ratings.count()) // PARTS_AT_ONCE
    parts = stored.unionByName(added).repartition(partitions, "mid", "yearmonth")
    return parts.groupBy("mid", "yearmonth").agg(*[F.sum(name).alias(name) for name in ("count", "total", "scored")])


def _extended_copies(store: TableStore, table: str, new_rows: DataFrame) -> jobs.Staged:
    """New rows for those lookup copies of ``table`` that are kept, in the copies' own buckets."""
    staged = jobs.Staged()
    for name, key, split_by in jobs.LOOKUP_COPIES:
        copy = clustered_copy_name(name, key)
        if name == table and store.exists(copy):
            rows = clustered(new_rows, key, split_by, int(store.meta(copy)["buckets"]))
            staged.append[copy] = ([store.stage(copy, rows, partition_by=[BUCKET])], new_rows.schema)
    return staged


def daily_update(
    store: TableStore, changes: DataFrame, rating_lines: DataFrame, tag_lines: DataFrame, delivery: str
) -> DataFrame:
    """Apply one delivery to the stored movies, ratings and tags, and bring lookup copies, movie
    documents and statistics up to date. A delivery whose name was applied before changes nothing.

    Work grows with the delivery where it can: sums per month take in only the new ratings, and
    documents are made anew only for movies that changed or got new tags. Malformed lines and changes
    without a mid are quarantined. Returns ``movie_overview``.
    """
    since = store.version()
    if store.exists(DELIVERIES) and not store.read(DELIVERIES).where(F.col("delivery") == delivery).isEmpty():
        return movie_overview(store)

    valid, rejected = upsert.split_null_keys(changes, "mid")
    lines = {"ratings": parse_rating_lines(rating_lines), "tags": parse_tag_lines(tag_lines)}
    rejects = rejected.select(F.lit("movie_updates").alias("input"), F.to_json(F.struct("*")).alias("line"))
    ledger = store.spark.range(1).select(F.lit(delivery).alias("delivery"), F.current_timestamp().alias("applied_at"))
    written = jobs.concurrently(
        {
            "movies": lambda: store.stage("movies", upsert.upsert(store.read("movies"), valid, "mid", "seq")),
            "ratings": lambda: store.stage("ratings", lines["ratings"].both, partition_by=["status"]),
            "tags": lambda: store.stage("tags", lines["tags"].both, partition_by=["status"]),
            "rejects": lambda: store.stage(jobs.REJECTED_CHANGES, rejects),
            "ledger": lambda: store.stage(DELIVERIES, ledger),
        }
    )
    loaded = {name: f"{written[name]}/status={LOADED}" for name in lines}
    movies = store.read_staged([written["movies"]], MOVIES)
    new_ratings = store.read_staged([loaded["ratings"]], RATINGS)
    new_tags = store.read_staged([loaded["tags"]], TAGS)
    touched = valid.select("mid").union(new_tags.select("mid")).distinct()
    documents = _updated_documents(store, movies, store.read("tags").unionByName(new_tags), touched)

    staged = jobs.Staged(
        replace={"movies": ([written["movies"]], MOVIES)},
        append={
            "ratings": ([loaded["ratings"]], RATINGS),
            "tags": ([loaded["tags"]], TAGS),
            jobs.REJECTED_LINES: ([f"{written[name]}/status=rejected" for name in lines], jobs.REJECTS_SCHEMA),
            jobs.REJECTED_CHANGES: ([written["rejects"]], jobs.REJECTS_SCHEMA),
            DELIVERIES: ([written["ledger"]], ledger.schema),
        },
    )
    derived = jobs.concurrently(
        {
            "documents": lambda: store.stage(jobs.MOVIE_DOCUMENTS, documents),
            "statistics": lambda: jobs.stage_statistics_of_parts(store, movies, _updated_month_parts(store, new_ratings)),
            "copies of ratings": lambda: _extended_copies(store, "ratings", new_ratings),
            "copies of tags": lambda: _extended_copies(store, "tags", new_tags),
        }
    )
    staged.replace[jobs.MOVIE_DOCUMENTS] = ([derived["documents"]], documents.schema)
    if store.exists(clustered_copy_name("movies", "mid")):
        staged = staged.merge(jobs.stage_lookup_copies(store, jobs.Staged({"movies": staged.replace["movies"]})))
    for part in ("statistics", "copies of ratings", "copies of tags"):
        staged = staged.merge(derived[part])
    staged.commit(store, since=since)
    return movie_overview(store)


def movie_overview(store: TableStore) -> DataFrame:
    """(mid, cnt, avg, tags) of every movie document, from the stored documents and statistics."""
    documents = store.read(jobs.MOVIE_DOCUMENTS).select("mid", "tags")
    return documents.join(store.read("movie_count_and_average"), "mid", "left").select(
        "mid", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"), "avg", "tags"
    )


def _removed_per_movie(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """How many rows of each movie are gone."""
    counts = before.groupBy("mid").agg(F.count(F.lit(1)).alias("before"))
    left = after.groupBy("mid").agg(F.count(F.lit(1)).alias("after"))
    return counts.join(left, "mid", "left").select("mid", (F.col("before") - F.coalesce("after", F.lit(0))).alias(name))


def forget_users(store: TableStore, uids: DataFrame) -> tuple[DataFrame, list[str]]:
    """Erase users, given as a relation of uids of any size, from all that is stored.

    Every table with a ``uid`` column is rewritten without them, lookup copies included, and so are
    quarantined rating and tag lines that begin with their id. Movie documents and statistics are made
    anew. Once that is published, superseded data that this ``store`` object wrote is removed.

    Returns (mid, ratings_removed, tags_removed, cnt, avg, tags) for each movie that had a rating or
    tag, and the folders of earlier runs that are out of use but still hold the users' rows. Those are
    not this run's to delete: remove them to complete the erasure. A run may be repeated at any time.
    """
    since = store.version()
    gone = uids.select(F.col(uids.columns[0]).cast("bigint").alias("uid")).where("uid IS NOT NULL").distinct()
    # written once: Spark knows its size before it plans, and leaves large tables in place if it is small
    gone = store.read_staged([store.stage("forgotten", gone)], gone.schema)
    copies = {clustered_copy_name(table, key) for table, key, _ in jobs.LOOKUP_COPIES}
    stored = {name: store.read(name) for name in store.tables()}
    personal = {name: rows for name, rows in stored.items() if "uid" in rows.columns and name not in copies}

    remaining = {name: rows.join(gone, "uid", "left_anti").select(*rows.columns) for name, rows in personal.items()}
    if jobs.REJECTED_LINES in stored:
        lines = stored[jobs.REJECTED_LINES]
        writer = F.when(F.col("input") != "movies", F.split("line", ",")[0].try_cast("bigint"))
        remaining[jobs.REJECTED_LINES] = (
            lines.withColumn("uid", writer).join(gone, "uid", "left_anti").select(*lines.columns)
        )
    tasks = {name: (lambda n=name, rows=rows: store.stage(n, rows)) for name, rows in remaining.items()}
    written = jobs.concurrently(tasks)

    staged = jobs.Staged({name: ([written[name]], rows.schema) for name, rows in remaining.items()})
    ratings, tag_rows = (store.read_staged(*staged.replace[name]) for name in ("ratings", "tags"))
    removed = _removed_per_movie(stored["ratings"], ratings, "ratings_removed").join(
        _removed_per_movie(stored["tags"], tag_rows, "tags_removed"), "mid", "full"
    ).na.fill(0, ["ratings_removed", "tags_removed"])
    staged.replace[ERASURE] = ([store.stage(ERASURE, removed)], removed.schema)
    documents = tags.movie_documents(stored["movies"], tag_rows)
    staged.replace[jobs.MOVIE_DOCUMENTS] = ([store.stage(jobs.MOVIE_DOCUMENTS, documents)], documents.schema)
    statistics = jobs.stage_statistics(store, stored["movies"], ratings)
    rewritten = jobs.Staged({name: staged.replace[name] for name in ("ratings", "tags")})
    staged.merge(statistics).merge(jobs.stage_lookup_copies(store, rewritten)).commit(store, since=since)
    others = store.erase_superseded()

    result = (
        store.read(ERASURE)
        .join(store.read("movie_count_and_average"), "mid", "left")
        .join(tags.movie_tag_summary(store.read("tags")), "mid", "left")
        .select("mid", "ratings_removed", "tags_removed", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"), "avg", "tags")
    )
    return result, others
