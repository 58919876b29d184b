"""A movie and a user holding a third of all rows: results stay exact, and every
aggregation keyed by them combines rows map-side before its shuffle."""

import pytest
from pyspark.sql import functions as F

from reelstats.operators import genres, stats, tags, validation
from reelstats.schemas import MOVIES, RATINGS, TAGS
from tests.compare import rows_of


@pytest.fixture(scope="module")
def skewed(spark):
    # Synthetic rows made up for this test: movie 1 and user 1 each take a third of them.
    n = 30000
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 500 + 2).alias("mid"),
        F.when(F.col("id") % 3 == 1, F.lit(1)).otherwise(F.col("id") % 700 + 2).alias("uid"),
        ((F.col("id") % 10 + 1) / 2).cast("double").alias("score"),
        (F.lit(1_000_000_000) + F.col("id") * 3600).cast("int").alias("timestamp"),
    )
    ratings = base.select(*RATINGS.names).repartition(6)
    movies = spark.range(1, 400).select(
        F.col("id").alias("mid"), *[F.lit("Drama|Comedy" if c == "genres" else "x").alias(c) for c in MOVIES.names[1:]]
    )
    tag_rows = base.select("uid", "mid", (F.col("uid") % 37).cast("string").alias("tag"), "timestamp")
    return movies, ratings, tag_rows.select(*TAGS.names)


def plan_of(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_exact_under_skew(spark, skewed):
    movies, ratings, _ = skewed
    pdf = ratings.toPandas()
    want = pdf.groupby("mid").agg(cnt=("score", "size"), avg=("score", "mean"), raters=("uid", "nunique"))
    got = {r.mid: (r.cnt, r.raters, r.avg) for r in stats.movie_rating_stats(ratings).collect()}
    assert got == {m: (int(w.cnt), int(w.raters), pytest.approx(w.avg)) for m, w in want.iterrows()}
    assert got[1][0] == 10000


@pytest.mark.parametrize(
    "build",
    [
        lambda m, r, t: stats.rate_more_movies(r),
        lambda m, r, t: stats.average_movies(r),
        lambda m, r, t: stats.movie_rating_stats(r),
        lambda m, r, t: stats.rate_more_recently_movies(r),
        lambda m, r, t: genres.genre_stats(m, r),
        lambda m, r, t: genres.user_genre_profile(m, r),
        lambda m, r, t: tags.movie_tag_summary(t),
        lambda m, r, t: validation.repeated_ratings(r),
    ],
)
def test_partial_aggregation_before_shuffle(spark, skewed, build):
    plan = plan_of(build(*skewed))
    assert "partial_" in plan or "HashAggregate(keys=[mid" in plan
    for line in plan.splitlines():
        assert "SortAggregate" not in line or "partial" in line


def test_leaderboard_under_skew(spark, skewed):
    movies, ratings, _ = skewed
    board = genres.genre_leaderboard(movies, ratings)
    assert board.groupBy("genres").count().filter("count > 10").count() == 0
    assert rows_of(board.select("genres").distinct()) == [("Comedy",), ("Drama",)]
