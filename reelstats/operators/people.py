"""Actors and directors: what they made and how it was rated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.stats import mean_of_sums, score_sums

ROLES = {"actor": "actors", "director": "directors"}  # role and the column that lists its people


def people_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """(role, person, movies, ratings, avg) for everybody that a movie names.

    Names count exactly as they stand between separators; empty ones name nobody. Ratings are summed
    up per movie first, so a popular movie with a long cast adds one row for each of its people, and
    a name repeated in a list or in copies of a movie's row adds nothing.
    """
    people = None
    for role, column in ROLES.items():
        named = movies.select(F.lit(role).alias("role"), F.explode(F.split(column, r"\|")).alias("person"), "mid")
        people = named if people is None else people.union(named)
    cast = people.where("person <> ''").distinct()
    return (
        cast.join(score_sums(ratings, ["mid"]), "mid", "left")
        .groupBy("role", "person")
        .agg(
            F.count(F.lit(1)).alias("movies"),
            F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("cnt"),
            F.sum("total").alias("total"),
            F.coalesce(F.sum("scored"), F.lit(0)).cast("bigint").alias("scored"),
        )
        .select("role", "person", "movies", F.col("cnt").alias("ratings"), mean_of_sums().alias("avg"))
    )
