"""Genre leaderboard and genre-level statistics.

A movie row matches a genre label when its genre text contains the label, case-insensitively
(see ``reelstats.functions.genres``). The labels are a fixed short list expanded per row, so
the label "join" is a narrow projection rather than a nested-loop join.

Scale notes: per-movie aggregates are computed before any join with the catalogue, so the
join inputs have one row per movie; the catalogue join is left to adaptive execution, which
broadcasts the smaller side only when its measured size allows; ranking uses a group limit
so each task forwards at most ``k`` rows per label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.genres import matching_labels
from reelstats.functions.order import score_desc_nan_null_last
from reelstats.functions.time import year_month
from reelstats.operators.stats import average_movies, mean_of_sums, score_sums
from reelstats.operators.topk import top_k
from reelstats.schemas import GENRE_LABELS


def movie_scores(movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Movies with their average score (inner join on mid): unrated movies and ratings of
    unknown movies drop out; repeated movie rows are each kept."""
    return movies.select("mid", "genres").join(averages.select("mid", "avg"), "mid", "inner")


def genre_matches(scored: DataFrame, labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """One row per label and scored movie row whose genres contain it."""
    return scored.select(
        F.explode(matching_labels(F.col("genres"), labels)).alias("label"), "mid", "avg"
    )


def labelled_scores(
    movies: DataFrame, averages: DataFrame, labels: Sequence[str] = GENRE_LABELS
) -> DataFrame:
    """``(label, mid, avg)`` for every label a scored movie row matches.

    Labels are attached on the catalogue side first, so the join carries only
    ``(mid, label)`` rows instead of the wide genre text, and movie rows matching no label
    never reach it. The result equals ``genre_matches(movie_scores(...))``.
    """
    labelled = movies.select(
        "mid", F.explode(matching_labels(F.col("genres"), labels)).alias("label")
    )
    return labelled.join(averages.select("mid", "avg"), "mid", "inner").select("label", "mid", "avg")


def genre_leaderboard(
    movies: DataFrame, ratings: DataFrame, labels: Sequence[str] = GENRE_LABELS, k: int = 10
) -> DataFrame:
    """Flat leaderboard ``(genres, rank, rid, score)``: per label the ``k`` best scored movie
    rows by average descending (NaN then null last), ties by ascending mid."""
    return rank_genre_matches(labelled_scores(movies, average_movies(ratings), labels), k)


def rank_genre_matches(matches: DataFrame, k: int = 10) -> DataFrame:
    order = score_desc_nan_null_last(F.col("avg")) + [F.col("mid").asc()]
    ranked = top_k(matches, ["label"], order, k)
    return ranked.select(
        F.col("label").alias("genres"),
        F.col("rank").cast("int").alias("rank"),
        F.col("mid").alias("rid"),
        F.col("avg").alias("score"),
    )


def nest_leaderboard(flat: DataFrame) -> DataFrame:
    """One row per label with ``recs``, the (rid, score) list in rank order.

    Each list holds at most ``k`` entries, so collecting it per label is bounded.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "rid", "score")))
    return flat.groupBy("genres").agg(
        F.transform(entries, lambda e: F.struct(e["rid"].alias("rid"), e["score"].alias("score"))).alias(
            "recs"
        )
    )


def genre_top_movies_nested(
    movies: DataFrame, ratings: DataFrame, labels: Sequence[str] = GENRE_LABELS, k: int = 10
) -> DataFrame:
    return nest_leaderboard(genre_leaderboard(movies, ratings, labels, k))


def movie_labels(movies: DataFrame, labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """Distinct ``(mid, label)`` pairs: a mid matches a label when any of its rows does."""
    return movies.select("mid", F.explode(matching_labels(F.col("genres"), labels)).alias("label")).distinct()


def movie_label_sets(movies: DataFrame, labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """One row per mid with the array of labels it matches (at most ``len(labels)``)."""
    return (
        movies.select("mid", F.explode(matching_labels(F.col("genres"), labels)).alias("label"))
        .groupBy("mid")
        .agg(F.array_sort(F.collect_set("label")).alias("labels"))
    )


def genre_stats(movies: DataFrame, ratings: DataFrame, labels: Sequence[str] = GENRE_LABELS) -> DataFrame:
    """Per label: matching movies, rated ones, rating rows and mean score."""
    per_movie = score_sums(ratings, ["mid"], rows="rows")
    joined = movie_labels(movies, labels).join(per_movie, "mid", "left")
    agg = joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("rows").alias("rated"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("ratings"),
        F.sum("total").alias("total"),
        F.coalesce(F.sum("scored"), F.lit(0)).alias("scored"),
    )
    return agg.select("label", "movies", "rated", "ratings", mean_of_sums().alias("avg"))


def genre_monthly_counts(
    movies: DataFrame, ratings: DataFrame, labels: Sequence[str] = GENRE_LABELS, zone: str = "UTC"
) -> DataFrame:
    """Ratings per label and calendar month; each rating counts once per label it matches."""
    monthly = (
        ratings.filter(F.col("timestamp").isNotNull())
        .select("mid", year_month(F.col("timestamp"), zone).alias("yearmonth"))
        .groupBy("mid", "yearmonth")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = monthly.join(movie_labels(movies, labels), "mid", "inner")
    return joined.groupBy("label", "yearmonth").agg(F.sum("n").cast("bigint").alias("ratings"))


def user_genre_profile(
    movies: DataFrame, ratings: DataFrame, labels: Sequence[str] = GENRE_LABELS
) -> DataFrame:
    """Per user and label: ratings given on matching movies and their mean score.

    Ratings join the distinct (mid, label) pairs of the catalogue. Adaptive execution
    broadcasts the pairs when their measured size allows and otherwise splits the partition
    of a very popular movie; sums are then built before the shuffle by (uid, label).
    """
    joined = ratings.select("uid", "mid", "score").join(movie_labels(movies, labels), "mid", "inner")
    return joined.groupBy("uid", "label").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("avg")
    )
