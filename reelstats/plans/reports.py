"""Results over a directory of input tables.

Each function takes a session and the directory holding ``movies``, ``ratings``, ``tags``
and the raw line tables as ``<name>.parquet``, and returns a lazy DataFrame; ingestion stores its rows first. The
``*_SQL`` constants state the same results in DuckDB SQL over views named after the input
tables; the test suite compares each query with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.functions.time import register_month_function
from reelstats.operators import approx, genres, history, people, stats, tags, validation
from reelstats.plans import jobs
from reelstats.plans import sql_parts as q
from reelstats.schemas import GENRE_LABELS, MOVIE_TEXT_COLUMNS, REFERENCE_GENRE_LABELS
from reelstats.sources.lines import parse_movie_lines, parse_rating_lines, parse_tag_lines
from reelstats.sources.read import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# -- per-movie statistics -------------------------------------------------------------

def rate_more_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per movie over the whole history."""
    return stats.rate_more_movies(_t(spark, tables_dir, "ratings"))


RATE_MORE_MOVIES_SQL = "SELECT mid, count(*) AS cnt FROM ratings GROUP BY mid"


def average_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain mean score per movie."""
    return stats.average_movies(_t(spark, tables_dir, "ratings"))


AVERAGE_MOVIES_SQL = "SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid"


def rate_more_recently_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per movie and UTC calendar month."""
    return stats.rate_more_recently_movies(_t(spark, tables_dir, "ratings"))


RATE_MORE_RECENTLY_MOVIES_SQL = f"""
SELECT mid, count(*) AS count, yearmonth
FROM (SELECT mid, {q.year_month_utc()} AS yearmonth FROM ratings)
GROUP BY mid, yearmonth
"""


def rating_year_month(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Each rating projected to (mid, score, yearmonth)."""
    return stats.rating_year_month(_t(spark, tables_dir, "ratings"), zone)


RATING_YEAR_MONTH_SQL = f"SELECT mid, score, {q.year_month_utc()} AS yearmonth FROM ratings"


MONTHLY_COUNTS_IN_ZONE_SPARK_SQL = """
SELECT mid, count(*) AS count, yearmonth
FROM (SELECT mid, {fn}(`timestamp`, '{zone}') AS yearmonth FROM {view})
GROUP BY mid, yearmonth
"""


def monthly_counts_in_zone(
    spark: SparkSession, tables_dir: str, zone: str = "Asia/Shanghai"
) -> DataFrame:
    """Ratings per movie and month in a named zone, written as SQL text over a view using
    the registered month function."""
    view = "ratings_in_zone"
    _t(spark, tables_dir, "ratings").createOrReplaceTempView(view)
    fn = register_month_function(spark)
    return spark.sql(MONTHLY_COUNTS_IN_ZONE_SPARK_SQL.format(fn=fn, zone=zone, view=view))


MONTHLY_COUNTS_IN_ZONE_SQL = f"""
SELECT mid, count(*) AS count, yearmonth
FROM (SELECT mid, {q.year_month_zone('Asia/Shanghai')} AS yearmonth FROM ratings)
GROUP BY mid, yearmonth
"""


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: rows, distinct raters, mean score."""
    return stats.movie_rating_stats(_t(spark, tables_dir, "ratings"))


MOVIE_RATING_STATS_SQL = """
SELECT mid, count(*) AS cnt, count(DISTINCT uid) AS raters, avg(score) AS avg
FROM ratings GROUP BY mid
"""


def ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: rows, distinct movies, mean score given."""
    return stats.ratings_per_user(_t(spark, tables_dir, "ratings"))


RATINGS_PER_USER_SQL = """
SELECT uid, count(*) AS cnt, count(DISTINCT mid) AS movies, avg(score) AS avg
FROM ratings GROUP BY uid
"""


def most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten movies by rating count."""
    return stats.most_rated_movies(_t(spark, tables_dir, "ratings"))


MOST_RATED_MOVIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, mid) AS INTEGER) AS rank, mid, cnt
FROM (SELECT mid, count(*) AS cnt FROM ratings GROUP BY mid)
QUALIFY rank <= 10
"""


def best_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten movies by plain mean score."""
    return stats.best_rated_movies(_t(spark, tables_dir, "ratings"))


BEST_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {q.score_order('avg')}, mid) AS INTEGER) AS rank, mid, avg
FROM (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid)
QUALIFY rank <= 10
"""


def monthly_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most rated movies of each UTC month."""
    return stats.monthly_top_movies(_t(spark, tables_dir, "ratings"))


MONTHLY_TOP_MOVIES_SQL = f"""
SELECT yearmonth,
       CAST(row_number() OVER (PARTITION BY yearmonth ORDER BY count DESC, mid) AS INTEGER) AS rank,
       mid, count
FROM (SELECT {q.year_month_utc()} AS yearmonth, mid, count(*) AS count
      FROM ratings WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 10
"""


def recent_most_rated_movies(
    spark: SparkSession, tables_dir: str, last_month: int = 201809, months: int = 6
) -> DataFrame:
    """Ten most rated movies over the trailing months ending with ``last_month``."""
    return stats.recent_most_rated_movies(_t(spark, tables_dir, "ratings"), last_month, months)


RECENT_MOST_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, mid) AS INTEGER) AS rank, mid, cnt
FROM (SELECT mid, count(*) AS cnt FROM ratings
      WHERE {q.year_month_utc()} BETWEEN 201804 AND 201809 GROUP BY mid)
QUALIFY rank <= 10
"""


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users rating in each UTC month."""
    return stats.monthly_active_users(_t(spark, tables_dir, "ratings"))


MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT {q.year_month_utc()} AS yearmonth, count(DISTINCT uid) AS users
FROM ratings WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per movie and score value."""
    return stats.score_distribution(_t(spark, tables_dir, "ratings"))


SCORE_DISTRIBUTION_SQL = "SELECT mid, score, count(*) AS ratings FROM ratings GROUP BY mid, score"


def movie_rating_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last rating time and active UTC months per movie."""
    return stats.movie_rating_span(_t(spark, tables_dir, "ratings"))


MOVIE_RATING_SPAN_SQL = f"""
SELECT mid, min("timestamp") AS first_rated, max("timestamp") AS last_rated,
       count(DISTINCT {q.year_month_utc()}) AS months
FROM ratings WHERE "timestamp" IS NOT NULL GROUP BY mid
"""


# -- genre leaderboard ----------------------------------------------------------------

def genre_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten movies per genre label as flat ranked rows."""
    return genres.genre_leaderboard(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


GENRE_LEADERBOARD_SQL = q.leaderboard_sql(GENRE_LABELS)


def genre_leaderboard_reference_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard over the label list that spells the crime label 'Ccrime' (which
    therefore matches no crime film), for comparison with leaderboards built from it."""
    return genres.genre_leaderboard(
        _t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"), REFERENCE_GENRE_LABELS
    )


GENRE_LEADERBOARD_REFERENCE_LABELS_SQL = q.leaderboard_sql(REFERENCE_GENRE_LABELS)


def genre_top_movies_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per label with its ranked (rid, score) list."""
    return genres.genre_top_movies_nested(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


GENRE_TOP_MOVIES_NESTED_SQL = f"""
SELECT genres, list({{'rid': rid, 'score': score}} ORDER BY rank) AS recs
FROM ({q.leaderboard_sql(GENRE_LABELS)}) GROUP BY genres
"""


def movie_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie rows with their average score."""
    ratings = _t(spark, tables_dir, "ratings")
    return genres.movie_scores(_t(spark, tables_dir, "movies"), stats.average_movies(ratings))


MOVIE_SCORES_SQL = """
SELECT m.mid, m.genres, a.avg
FROM movies m JOIN (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid) a ON a.mid = m.mid
"""


def genre_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label and scored movie pairs where the movie's genres contain the label."""
    ratings = _t(spark, tables_dir, "ratings")
    return genres.labelled_scores(_t(spark, tables_dir, "movies"), stats.average_movies(ratings))


GENRE_MATCHES_SQL = f"""
SELECT g.label, m.mid, a.avg
FROM movies m JOIN (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid) a ON a.mid = m.mid
JOIN {q.labels_values()} ON contains(lower(m.genres), lower(g.label))
"""


def genre_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings per genre label and UTC month."""
    return genres.genre_monthly_counts(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


_MID_LABELS = f"""
(SELECT DISTINCT m.mid, g.label FROM movies m
 JOIN {q.labels_values()} ON contains(lower(m.genres), lower(g.label)))
"""

GENRE_MONTHLY_COUNTS_SQL = f"""
SELECT ml.label, {q.year_month_utc('r."timestamp"')} AS yearmonth, count(*) AS ratings
FROM ratings r JOIN {_MID_LABELS} ml ON ml.mid = r.mid
WHERE r."timestamp" IS NOT NULL
GROUP BY 1, 2
"""


def genre_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre label: catalogue size, rated movies, rating rows, mean score."""
    return genres.genre_stats(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


GENRE_STATS_SQL = f"""
SELECT ml.label, count(DISTINCT ml.mid) AS movies, count(DISTINCT r.mid) AS rated,
       count(r.mid) AS ratings, avg(r.score) AS avg
FROM {_MID_LABELS} ml LEFT JOIN ratings r ON r.mid = ml.mid
GROUP BY ml.label
"""


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and genre label: ratings given and mean score."""
    return genres.user_genre_profile(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


USER_GENRE_PROFILE_SQL = f"""
SELECT r.uid, ml.label, count(*) AS ratings, avg(r.score) AS avg
FROM ratings r JOIN {_MID_LABELS} ml ON ml.mid = r.mid
GROUP BY r.uid, ml.label
"""


# -- tags -----------------------------------------------------------------------------

def movie_tag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tags per movie joined with '|'."""
    return tags.movie_tag_summary(_t(spark, tables_dir, "tags"))


MOVIE_TAG_SUMMARY_SQL = """
SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags
FROM (SELECT DISTINCT mid, tag FROM tags WHERE tag IS NOT NULL) GROUP BY mid
"""


def movies_with_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every movie row with its tag summary."""
    return tags.movies_with_tags(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "tags"))


MOVIES_WITH_TAGS_SQL = f"""
SELECT m.mid, m.name, m."describe", m.timelong, m.issue, m.shoot, m.language, m.genres,
       m.actors, m.directors, s.tags
FROM movies m LEFT JOIN ({MOVIE_TAG_SUMMARY_SQL}) s ON s.mid = m.mid
"""


def user_tag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tags per user joined with '|', with their number."""
    return tags.user_tag_summary(_t(spark, tables_dir, "tags"))


USER_TAG_SUMMARY_SQL = """
SELECT uid, string_agg(tag, '|' ORDER BY tag) AS tags, count(*) AS n
FROM (SELECT DISTINCT uid, tag FROM tags WHERE tag IS NOT NULL) GROUP BY uid
"""


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tag value: rows, distinct users, distinct movies."""
    return tags.tag_counts(_t(spark, tables_dir, "tags"))


TAG_COUNTS_SQL = """
SELECT tag, count(*) AS rows, count(DISTINCT uid) AS users, count(DISTINCT mid) AS movies
FROM tags WHERE tag IS NOT NULL GROUP BY tag
"""


# -- validation -----------------------------------------------------------------------

def orphan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings naming a movie missing from the catalogue."""
    return validation.orphans(_t(spark, tables_dir, "ratings"), _t(spark, tables_dir, "movies"))


ORPHAN_RATINGS_SQL = """
SELECT uid, mid, score, "timestamp" FROM ratings r
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.mid = r.mid)
"""


def orphan_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tags naming a movie missing from the catalogue."""
    return validation.orphans(_t(spark, tables_dir, "tags"), _t(spark, tables_dir, "movies"))


ORPHAN_TAGS_SQL = """
SELECT uid, mid, tag, "timestamp" FROM tags t
WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.mid = t.mid)
"""


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue movies with no rating."""
    return validation.unrated_movies(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


UNRATED_MOVIES_SQL = """
SELECT DISTINCT mid FROM movies m
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.mid = m.mid)
"""


def duplicate_movie_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids stored more than once, with distinct-version counts."""
    return validation.duplicate_movie_ids(_t(spark, tables_dir, "movies"))


DUPLICATE_MOVIE_IDS_SQL = """
SELECT mid, sum(copies) AS rows, count(*) AS versions FROM (
  SELECT mid, name, "describe", timelong, issue, shoot, language, genres, actors, directors,
         count(*) AS copies
  FROM movies GROUP BY ALL)
GROUP BY mid HAVING sum(copies) >= 2
"""


def repeated_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(uid, mid) pairs rated more than once."""
    return validation.repeated_ratings(_t(spark, tables_dir, "ratings"))


REPEATED_RATINGS_SQL = """
SELECT uid, mid, sum(copies) AS ratings, count(*) AS versions FROM (
  SELECT uid, mid, score, "timestamp", count(*) AS copies FROM ratings GROUP BY ALL)
GROUP BY uid, mid HAVING sum(copies) >= 2
"""


# -- approximate ----------------------------------------------------------------------

def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie."""
    return approx.approx_distinct_raters(_t(spark, tables_dir, "ratings"))


def approx_median_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lower median score per movie."""
    return approx.approx_median_score(_t(spark, tables_dir, "ratings"))


def approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC month."""
    return approx.approx_monthly_active_users(_t(spark, tables_dir, "ratings"))


# -- parsing --------------------------------------------------------------------------

def ingest_movies(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed movie rows parsed from raw '^'-delimited lines and stored beside a quarantine of
    malformed lines; with ``strict``, a malformed line is an error and nothing is stored."""
    return jobs.ingest(jobs.new_store(spark, "ingest-movies"), "movies", _t(spark, tables_dir, "movie_lines"), strict)


INGEST_MOVIES_SQL = f"""
SELECT mid, name, "describe", timelong, issue, shoot, language, genres, actors, directors
FROM ({q.parsed_movie_lines()}) WHERE ok
"""


def ingest_ratings(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed rating rows parsed from raw comma-delimited lines and stored beside a quarantine of
    malformed lines; with ``strict``, a malformed line is an error and nothing is stored."""
    return jobs.ingest(jobs.new_store(spark, "ingest-ratings"), "ratings", _t(spark, tables_dir, "rating_lines"), strict)


INGEST_RATINGS_SQL = f"""
SELECT uid, mid, score, "timestamp" FROM ({q.parsed_rating_lines()}) WHERE ok
"""


def ingest_tags(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed tag rows parsed from raw comma-delimited lines and stored beside a quarantine of
    malformed lines; with ``strict``, a malformed line is an error and nothing is stored."""
    return jobs.ingest(jobs.new_store(spark, "ingest-tags"), "tags", _t(spark, tables_dir, "tag_lines"), strict)


INGEST_TAGS_SQL = f"""
SELECT uid, mid, tag, "timestamp" FROM ({q.parsed_tag_lines()}) WHERE ok
"""


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every malformed line of the three raw inputs with its input name (the quarantine a
    load would write), for review before a strict load."""
    return (
        parse_movie_lines(_t(spark, tables_dir, "movie_lines")).rejects
        .unionByName(parse_rating_lines(_t(spark, tables_dir, "rating_lines")).rejects)
        .unionByName(parse_tag_lines(_t(spark, tables_dir, "tag_lines")).rejects)
    )


REJECTED_LINES_SQL = f"""
SELECT 'movies' AS input, value AS line FROM ({q.parsed_movie_lines()}) WHERE NOT ok
UNION ALL
SELECT 'ratings', value FROM ({q.parsed_rating_lines()}) WHERE NOT ok
UNION ALL
SELECT 'tags', value FROM ({q.parsed_tag_lines()}) WHERE NOT ok
"""


# -- history and people ---------------------------------------------------------------

def document_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that each movie document had through keyed changes, what replaced it, and which
    columns it changed."""
    return history.document_versions(_t(spark, tables_dir, "movie_updates"), MOVIE_TEXT_COLUMNS)


_TEXT_COLUMNS = ", ".join(f'"{c}"' for c in MOVIE_TEXT_COLUMNS)
_CHANGED = ", ".join(f"""CASE WHEN lag("{c}") OVER w IS DISTINCT FROM "{c}" THEN '{c}' END""" for c in MOVIE_TEXT_COLUMNS)

DOCUMENT_HISTORY_SQL = f"""
WITH changes AS (SELECT DISTINCT ON (seq) * FROM movie_updates WHERE mid IS NOT NULL)
SELECT mid, CAST(row_number() OVER w AS INTEGER) AS version, seq, lead(seq) OVER w AS next_seq, changed_at,
       CASE WHEN row_number() OVER w > 1 THEN list_filter([{_CHANGED}], lambda c: c IS NOT NULL) END AS changed,
       {_TEXT_COLUMNS}
FROM changes WINDOW w AS (PARTITION BY mid ORDER BY seq)
"""


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the users who gave their first rating in a month, how many rated in each later month."""
    return history.user_retention(_t(spark, tables_dir, "ratings"))


USER_RETENTION_SQL = f"""
WITH months AS (
    SELECT DISTINCT uid, {q.year_month_utc()} AS month FROM ratings WHERE "timestamp" IS NOT NULL),
seen AS (SELECT uid, month, min(month) OVER (PARTITION BY uid) AS cohort FROM months)
SELECT cohort, CAST((month // 100 - cohort // 100) * 12 + month % 100 - cohort % 100 AS INTEGER) AS months_later,
       count(*) AS users
FROM seen GROUP BY ALL
"""


def people_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per actor and per director: movies in the catalogue, their ratings and mean score."""
    return people.people_stats(_t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


PEOPLE_STATS_SQL = """
WITH people AS (
    SELECT DISTINCT role, person, mid FROM (
        SELECT 'actor' AS role, unnest(string_split(actors, '|')) AS person, mid FROM movies
        UNION ALL
        SELECT 'director', unnest(string_split(directors, '|')), mid FROM movies)
    WHERE person <> '')
SELECT role, person, count(DISTINCT people.mid) AS movies, count(ratings.mid) AS ratings, avg(score) AS avg
FROM people LEFT JOIN ratings ON people.mid = ratings.mid
GROUP BY role, person
"""
