"""Micro-batch folds: each takes the store and one micro-batch and returns the commit
arguments (staged replacements and appends) that bring the stored tables up to date.

Running totals are kept as decomposable sums (rows, sum of non-null scores, their number),
so folding a batch adds the batch's sums to the stored sums of the keys it touches; the
result is the same however the input is cut into batches. Each batch's sums are written once
and read back, so the merge never recomputes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.time import year_month
from reelstats.operators import genres, tags, upsert
from reelstats.operators.merge import merge_by_key
from reelstats.operators.stats import mean_of_sums, score_sums
from reelstats.plans.jobs import REJECTS_SCHEMA, concurrently
from reelstats.schemas import GENRE_LABELS, MOVIE_COLUMNS, RATINGS, TAGS, bind
from reelstats.sources.store import TableStore

TOTALS = "movie_rating_totals"


def _read_or_empty(store: TableStore, name: str, like: DataFrame) -> DataFrame:
    if store.exists(name):
        return store.read(name)
    return store.spark.createDataFrame([], like.schema)


def _stage(store: TableStore, name: str, df: DataFrame) -> tuple[str, DataFrame]:
    """Stage ``df`` and return the staged path with a relation reading it back."""
    rel = store.stage(name, df)
    return rel, store.spark.read.schema(df.schema).parquet(store.absolute(rel))


# -- per-movie totals -----------------------------------------------------------------

def merge_totals(stored: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``delta`` totals to ``stored`` totals per key.

    Only the stored rows of keys present in the batch are re-aggregated; the others pass
    through a broadcastable anti join without being shuffled.
    """
    return merge_by_key(
        stored,
        delta,
        keys,
        [
            F.sum("cnt").cast("bigint").alias("cnt"),
            F.sum("total").alias("total"),
            F.sum("scored").cast("bigint").alias("scored"),
        ],
    )


def averages_of(totals: DataFrame) -> DataFrame:
    return totals.select("mid", mean_of_sums().alias("avg"))


def fold_movie_totals(store: TableStore, batch: DataFrame) -> tuple[dict, DataFrame]:
    """New per-movie totals after ``batch``; returns (commit entries, staged totals).

    The batch's own totals are written once and read back, so the merge reads them
    instead of aggregating the batch again for each of its inputs.
    """
    delta_rel, delta = _stage(store, f"{TOTALS}_batch", score_sums(bind(batch, RATINGS), ["mid"]))
    if not store.exists(TOTALS):
        # first micro-batch: its totals are the table
        return {TOTALS: ([delta_rel], delta.schema)}, delta
    merged = merge_totals(store.read(TOTALS), delta, ["mid"])
    rel, totals = _stage(store, TOTALS, merged)
    return {TOTALS: ([rel], merged.schema)}, totals


MONTHLY = "rate_more_recently_movies"


def fold_monthly_counts(store: TableStore, batch: DataFrame, zone: str = "UTC") -> dict:
    """Fold a micro-batch into the monthly counts, rewriting only the years it touches.

    The stored table is kept as one folder per calendar year. Ratings arrive roughly in
    time order, so a micro-batch touches the current year and a few late ones: only their
    folders are read, merged with the batch's counts and rewritten; every other year's
    folder is carried over in the commit. The touched years (a short list) are taken to the
    driver to choose the folders.
    """
    counts = (
        bind(batch, RATINGS)
        .select("mid", year_month(F.col("timestamp"), zone).alias("yearmonth"))
        .groupBy("mid", "yearmonth")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("mid", "count", "yearmonth")
    )
    year = F.floor(F.col("yearmonth") / 100).cast("int")
    if not store.exists(MONTHLY):
        # first micro-batch: its counts are the table
        years = store.stage_partitions(MONTHLY, counts.withColumn("_year", year), "_year")
    else:
        _, delta = _stage(store, f"{MONTHLY}_batch", counts)
        years = store.meta(MONTHLY).get("years", {})
        touched = [_year_key(r[0]) for r in delta.select(year.alias("y")).distinct().collect()]
        old_folders = [years[y] for y in touched if y in years]
        merged = delta
        if old_folders:
            old = store.read_staged(old_folders, delta.schema)
            merged = old.unionByName(delta).groupBy("mid", "yearmonth").agg(
                F.sum("count").cast("bigint").alias("count")
            ).select("mid", "count", "yearmonth")
        years.update(store.stage_partitions(MONTHLY, merged.withColumn("_year", year), "_year"))
    return {
        "replace": {MONTHLY: (sorted(years.values()), counts.schema)},
        "meta": {MONTHLY: {"years": years}},
    }


def open_monthly_counts(store: TableStore, batch: DataFrame, lateness_days: int, zone: str = "UTC") -> dict:
    """Fold a micro-batch into the monthly counts, less ratings whose month is closed.

    The watermark is the latest rating time seen so far, no later than the present, minus the
    allowed lateness; months before the one that it lies in are closed. It is kept with the counts,
    in the same commit. A rating stamped in the future counts in its month and does not move the
    watermark. Ratings without a time belong to no month and are left out.
    """
    known = store.meta(MONTHLY).get("watermark") if store.exists(MONTHLY) else None
    in_time = batch.where(F.col("timestamp").isNotNull())
    if known is not None:
        in_time = in_time.where(year_month(F.col("timestamp"), zone) >= year_month(F.lit(known), zone))
    past = batch.where(F.col("timestamp") <= F.unix_seconds(F.current_timestamp()))
    latest = past.agg(F.max("timestamp")).first()[0]
    marks = [known, None if latest is None else latest - lateness_days * 86400]
    changes = fold_monthly_counts(store, in_time, zone)
    changes["meta"][MONTHLY]["watermark"] = max((mark for mark in marks if mark is not None), default=None)
    return changes


def closed_monthly_counts(store: TableStore, zone: str = "UTC") -> DataFrame:
    """The monthly counts that no later rating can change."""
    watermark = F.lit(store.meta(MONTHLY).get("watermark")).cast("long")
    return store.read(MONTHLY).where(F.col("yearmonth") < year_month(watermark, zone))


def _year_key(value) -> str:
    return "null" if value is None else str(value)


def rate_more_movies(store: TableStore, batch: DataFrame) -> dict:
    replace, totals = fold_movie_totals(store, batch)
    out = totals.select("mid", "cnt")
    replace["rate_more_movies"] = ([store.stage("rate_more_movies", out)], out.schema)
    return {"replace": replace}


def average_movies(store: TableStore, batch: DataFrame) -> dict:
    replace, totals = fold_movie_totals(store, batch)
    out = averages_of(totals)
    replace["average_movies"] = ([store.stage("average_movies", out)], out.schema)
    return {"replace": replace}


def leaderboard_from_totals(
    movies: DataFrame, totals: DataFrame, labels: Sequence[str] = GENRE_LABELS, k: int = 10
) -> DataFrame:
    matches = genres.labelled_scores(movies, averages_of(totals), labels)
    return genres.rank_genre_matches(matches, k)


def genre_leaderboard(store: TableStore, batch: DataFrame, movies: DataFrame) -> dict:
    replace, totals = fold_movie_totals(store, batch)
    board = leaderboard_from_totals(movies, totals)
    replace["genre_leaderboard"] = ([store.stage("genre_leaderboard", board)], board.schema)
    return {"replace": replace}


def statistics(store: TableStore, batch: DataFrame, movies: DataFrame, zone: str = "UTC") -> dict:
    """All four statistics tables, published together after each micro-batch."""
    batch = batch.persist()
    try:
        first = concurrently(
            {
                "totals": lambda: fold_movie_totals(store, batch),
                "monthly": lambda: fold_monthly_counts(store, batch, zone),
            }
        )
        replace, totals = first["totals"]
        monthly = first["monthly"]
        replace.update(monthly["replace"])
        outputs = {
            "rate_more_movies": totals.select("mid", "cnt"),
            "average_movies": averages_of(totals),
            "genres_top_movies": genres.nest_leaderboard(leaderboard_from_totals(movies, totals)),
        }
        written = concurrently({n: (lambda n=n, df=df: store.stage(n, df)) for n, df in outputs.items()})
        for name, df in outputs.items():
            replace[name] = ([written[name]], df.schema)
    finally:
        batch.unpersist()
    return {"replace": replace, "meta": monthly["meta"]}


# -- tags -----------------------------------------------------------------------------

TAG_PAIRS = "movie_tag_pairs"


def movie_tag_summary(store: TableStore, batch: DataFrame) -> dict:
    """Append the batch's new distinct (mid, tag) pairs and recompute the summaries of the
    movies that gained a tag; other movies' summaries are carried over unchanged.

    Stored pairs are first narrowed to the movies named in the batch (a semi join whose
    small side adaptive execution broadcasts), so the batch never shuffles the whole pair
    table.
    """
    pairs = bind(batch, TAGS).filter(F.col("tag").isNotNull()).select("mid", "tag").distinct()
    stored_pairs = _read_or_empty(store, TAG_PAIRS, pairs)
    relevant = stored_pairs.join(pairs.select("mid").distinct(), "mid", "left_semi")
    new_pairs = pairs.join(relevant, ["mid", "tag"], "left_anti")
    pairs_rel, new_read = _stage(store, TAG_PAIRS, new_pairs)
    touched = new_read.select("mid").distinct()
    fresh = tags.movie_tag_summary(relevant.join(touched, "mid", "left_semi").unionByName(new_read))
    name = "movie_tag_summary"
    stored_summary = _read_or_empty(store, name, fresh)
    summary = stored_summary.join(touched, "mid", "left_anti").unionByName(fresh)
    rel = store.stage(name, summary)
    return {
        "append": {TAG_PAIRS: ([pairs_rel], pairs.schema)},
        "replace": {name: ([rel], summary.schema)},
    }


# -- documents ------------------------------------------------------------------------

DOCUMENTS = "movie_documents"
REJECTED_CHANGES = "rejected_changes"


def movie_document_upsert(store: TableStore, batch: DataFrame) -> dict:
    """Apply a batch of keyed changes to the stored documents.

    Documents keep the ``seq`` of the change that produced them (null for the original
    rows), so a change older than the stored one for its mid is ignored, and a
    redelivered change changes nothing.
    """
    valid, rejected = upsert.split_null_keys(batch, "mid")
    winners = upsert.latest_per_key(valid, "mid", "seq", list(MOVIE_COLUMNS))
    current = store.read(DOCUMENTS)
    current_seq = (
        current.join(winners.select("mid"), "mid", "left_semi")
        .groupBy("mid")
        .agg(F.max("seq").alias("current_seq"))
    )
    applied = (
        winners.join(current_seq, "mid", "left")
        .filter(F.col("current_seq").isNull() | (F.col("seq") > F.col("current_seq")))
        .select(*current.columns)
    )
    docs = current.join(applied.select("mid"), "mid", "left_anti").unionByName(applied)
    rel = store.stage(DOCUMENTS, docs)
    rejects = rejected.select(F.lit("movie_updates").alias("input"), F.to_json(F.struct("*")).alias("line"))
    rej_rel = store.stage(REJECTED_CHANGES, rejects)
    return {
        "replace": {DOCUMENTS: ([rel], docs.schema)},
        "append": {REJECTED_CHANGES: ([rej_rel], REJECTS_SCHEMA)},
    }
