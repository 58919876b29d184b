"""Rating statistics between any two places that Spark can read and write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.operators import genres
from reelstats.operators.stats import mean_of_sums
from reelstats.plans.jobs import MONTHLY_SCHEMA, STATISTICS_TABLES, movie_month_parts
from reelstats.schemas import GENRE_LABELS, MOVIES, RATINGS
from reelstats.sources.connectors import SCHEMA_ON_READ, read_source, write_sink


@dataclass(frozen=True)
class Place:
    """Where tables lie: a data source format with its options.

    In ``path`` and the options' values, ``{table}`` stands for a table's name, as in
    ``Place("json", path="/exports/{table}")`` or ``Place("jdbc", {"url": "...", "dbtable": "{table}"})``.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    path: str | None = None

    def of(self, table: str) -> dict:
        options = {name: value.format(table=table) for name, value in self.options.items()}
        return {"fmt": self.format, "options": options, "path": self.path and self.path.format(table=table)}


def _read_checked(spark: SparkSession, place: Place, table: str, schema: T.StructType) -> DataFrame:
    """The table with its declared columns; a missing or unreadable one is an error now.

    Formats without a schema of their own are read through once for that. There a column that no row
    holds is missing, and a value of another type is unreadable.
    """
    if place.format.lower() not in SCHEMA_ON_READ:
        return read_source(spark, schema=schema, **place.of(table))
    strict = Place(place.format, {**place.options, "mode": "FAILFAST"}, place.path)
    rows = read_source(spark, schema=schema, **strict.of(table))
    held = rows.agg(F.count(F.lit(1)).alias("all rows"), *[F.count(name).alias(name) for name in schema.names]).first()
    missing = [name for name in schema.names if held["all rows"] and not held[name]]
    if missing:
        raise ValueError(f"{table} has no column {', '.join(missing)}")
    return rows


def publish_statistics(spark: SparkSession, source: Place, sink: Place) -> DataFrame:
    """Compute the four rating statistics from ``ratings`` and ``movies`` of one place and publish them
    to another, each replacing its previous contents. Returns every figure, read back from there:
    (result, mid, yearmonth, genres, rank, value).

    Both inputs are checked before anything is published.
    """
    ratings = _read_checked(spark, source, "ratings", RATINGS)
    movies = _read_checked(spark, source, "movies", MOVIES)
    parts = movie_month_parts(ratings).persist()
    sums = [F.sum(name).alias(name) for name in ("count", "total", "scored")]
    totals = parts.groupBy("mid").agg(*sums).select("mid", F.col("count").alias("cnt"), mean_of_sums().alias("avg"))
    averages = totals.select("mid", "avg")
    results = {
        "rate_more_movies": totals.select("mid", "cnt"),
        "rate_more_recently_movies": parts.select(*MONTHLY_SCHEMA.names),
        "average_movies": averages,
        "genres_top_movies": genres.nest_leaderboard(
            genres.rank_genre_matches(genres.labelled_scores(movies, averages, GENRE_LABELS), 10)
        ),
    }
    for table, rows in results.items():
        write_sink(rows, **sink.of(table))
    parts.unpersist()
    return published_figures(spark, sink, {table: rows.schema for table, rows in results.items()})


def published_figures(spark: SparkSession, sink: Place, schemas: Mapping[str, T.StructType]) -> DataFrame:
    """The four published statistics in one relation, a row for each figure."""
    monthly, counts, means, top = (
        read_source(spark, schema=schemas[table], **sink.of(table))
        for table in ("rate_more_recently_movies", "rate_more_movies", "average_movies", "genres_top_movies")
    )
    entries = top.select("genres", F.posexplode("recs").alias("place", "entry"))
    figures = {
        "rate_more_movies": (counts, {"mid": F.col("mid"), "value": F.col("cnt")}),
        "rate_more_recently_movies": (monthly, {"mid": F.col("mid"), "yearmonth": F.col("yearmonth"), "value": F.col("count")}),
        "average_movies": (means, {"mid": F.col("mid"), "value": F.col("avg")}),
        "genres_top_movies": (
            entries,
            {"mid": F.col("entry.rid"), "genres": F.col("genres"), "rank": F.col("place") + 1, "value": F.col("entry.score")},
        ),
    }
    types = {"mid": "bigint", "yearmonth": "int", "genres": "string", "rank": "int", "value": "double"}
    found = None
    for table in STATISTICS_TABLES:
        rows, columns = figures[table]
        cast = [columns.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in types.items()]
        part = rows.select(F.lit(table).alias("result"), *cast)
        found = part if found is None else found.union(part)
    return found
