"""Shared fragments of the DuckDB reference SQL used to test the Spark queries.

Views are named after the input tables (``movies``, ``ratings``, ``tags``, ...).
"""

from __future__ import annotations

from collections.abc import Sequence

from reelstats.schemas import GENRE_LABELS


def labels_values(labels: Sequence[str] = GENRE_LABELS) -> str:
    """``(VALUES ...) AS g(label)`` for a label list."""
    rows = ", ".join("('" + label.replace("'", "''") + "')" for label in labels)
    return f"(VALUES {rows}) AS g(label)"


def year_month_utc(col: str = '"timestamp"') -> str:
    t = f"(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST({col} AS BIGINT)))"
    return f"CAST(year({t}) * 100 + month({t}) AS INTEGER)"


def year_month_zone(zone: str, col: str = '"timestamp"') -> str:
    t = f"timezone('{zone}', to_timestamp(CAST({col} AS BIGINT)))"
    return f"CAST(year({t}) * 100 + month({t}) AS INTEGER)"


# Sort keys for "score descending, NaN then null last".
def score_order(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN 1 WHEN {col} IS NULL THEN 2 ELSE 0 END, {col} DESC"


def leaderboard_sql(
    labels: Sequence[str] = GENRE_LABELS, k: int = 10, movies: str = "movies", ratings: str = "ratings"
) -> str:
    return f"""
SELECT genres, rank, rid, score FROM (
  SELECT g.label AS genres, m.mid AS rid, a.avg AS score,
         CAST(row_number() OVER (PARTITION BY g.label ORDER BY {score_order('a.avg')}, m.mid) AS INTEGER) AS rank
  FROM {movies} m
  JOIN (SELECT mid, avg(score) AS avg FROM {ratings} GROUP BY mid) a ON a.mid = m.mid
  JOIN {labels_values(labels)} ON contains(lower(m.genres), lower(g.label))
) ranked WHERE rank <= {k}
"""


TRIM_FIELD = r"regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
INT_OK = r"(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) BETWEEN -2147483648 AND 2147483647)"
DOUBLE_OK = (
    r"(regexp_full_match({f}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    r" OR {f} IN ('NaN', 'Infinity', '-Infinity'))"
)


def _split(table: str, delimiter: str) -> str:
    d = "\\" + delimiter if delimiter in "^$.|?*+()[]{}\\" else delimiter
    return (
        f"SELECT value, len(f) AS n, list_transform(f, lambda x: {TRIM_FIELD}) AS g FROM ("
        f"SELECT value, string_split(regexp_replace(value, '({d})+$', ''), '{delimiter}') AS f FROM {table})"
    )


def parsed_movie_lines(table: str = "movie_lines") -> str:
    ok = f"(n >= 10 AND {INT_OK.format(f='g[1]')})"
    return f"""
SELECT value, {ok} AS ok, CAST(g[1] AS BIGINT) AS mid,
       g[2] AS name, g[3] AS "describe", g[4] AS timelong, g[5] AS issue, g[6] AS shoot,
       g[7] AS language, g[8] AS genres, g[9] AS actors, g[10] AS directors
FROM ({_split(table, '^')})
"""


def parsed_rating_lines(table: str = "rating_lines") -> str:
    ok = (
        f"(n >= 4 AND {INT_OK.format(f='g[1]')} AND {INT_OK.format(f='g[2]')}"
        f" AND {DOUBLE_OK.format(f='g[3]')} AND {INT_OK.format(f='g[4]')})"
    )
    return f"""
SELECT value, {ok} AS ok,
       TRY_CAST(g[1] AS BIGINT) AS uid, TRY_CAST(g[2] AS BIGINT) AS mid,
       TRY_CAST(g[3] AS DOUBLE) AS score, TRY_CAST(g[4] AS INTEGER) AS "timestamp"
FROM ({_split(table, ',')})
"""


def parsed_tag_lines(table: str = "tag_lines") -> str:
    ok = (
        f"(n >= 4 AND {INT_OK.format(f='g[1]')} AND {INT_OK.format(f='g[2]')}"
        f" AND {INT_OK.format(f='g[4]')})"
    )
    return f"""
SELECT value, {ok} AS ok,
       TRY_CAST(g[1] AS BIGINT) AS uid, TRY_CAST(g[2] AS BIGINT) AS mid,
       g[3] AS tag, TRY_CAST(g[4] AS INTEGER) AS "timestamp"
FROM ({_split(table, ',')})
"""


def statistics_counts_sql(movies: str = "movies", ratings: str = "ratings", label: str = "result") -> str:
    """Row counts of the four statistics tables over the given relations."""
    return f"""
SELECT 'rate_more_movies' AS {label}, count(*) AS rows FROM (SELECT DISTINCT mid FROM {ratings})
UNION ALL
SELECT 'rate_more_recently_movies', count(*)
FROM (SELECT DISTINCT mid, {year_month_utc()} AS ym FROM {ratings})
UNION ALL
SELECT 'average_movies', count(*) FROM (SELECT DISTINCT mid FROM {ratings})
UNION ALL
SELECT 'genres_top_movies', count(*)
FROM (SELECT DISTINCT genres FROM ({leaderboard_sql(GENRE_LABELS, 10, movies, ratings)}))
"""
