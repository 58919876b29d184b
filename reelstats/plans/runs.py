"""Writing jobs and key lookups run over a directory of input tables.

Each function takes a session and the directory holding the input tables as
``<name>.parquet``, runs the job against a fresh table store under the session's shared
folder (see ``reelstats.plans.workspace``), and returns the job's result read back from
the store. The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans import catalogue, jobs, portable, upkeep
from reelstats.plans import sql_parts as q
from reelstats.plans.workspace import new_store_root
from reelstats.schemas import GENRE_LABELS, MOVIE_COLUMNS
from reelstats.sources.connectors import write_sink
from reelstats.sources.lookup import clustered_copy_name, lookup, publish_copy, stage_clustered_copy
from reelstats.sources.read import read_table, table_path
from reelstats.sources.store import TableStore

_MOVIE_COLS = ", ".join('"describe"' if c == "describe" else c for c in MOVIE_COLUMNS)


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# -- load and refresh -------------------------------------------------------------------

def load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw movie, rating and tag lines into stored tables with lookup copies;
    returns ``(table, loaded, rejected)``."""
    store = jobs.new_store(spark, "load")
    return jobs.load(
        store,
        _t(spark, tables_dir, "movie_lines"),
        _t(spark, tables_dir, "rating_lines"),
        _t(spark, tables_dir, "tag_lines"),
    )


LOAD_JOB_SQL = f"""
SELECT 'movies' AS "table", count(*) FILTER (WHERE ok) AS loaded, count(*) FILTER (WHERE NOT ok) AS rejected
FROM ({q.parsed_movie_lines()})
UNION ALL
SELECT 'ratings', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM ({q.parsed_rating_lines()})
UNION ALL
SELECT 'tags', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE NOT ok) FROM ({q.parsed_tag_lines()})
"""


def statistics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute and store the four rating statistics; returns ``(result, rows)``."""
    store = jobs.new_store(spark, "statistics")
    return jobs.refresh_statistics(store, _t(spark, tables_dir, "movies"), _t(spark, tables_dir, "ratings"))


STATISTICS_JOB_SQL = q.statistics_counts_sql()


def full_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw files, then recompute the statistics from them; returns
    ``(table, rows)`` for the seven stored tables."""
    store = jobs.new_store(spark, "refresh")
    return jobs.full_refresh(
        store,
        _t(spark, tables_dir, "movie_lines"),
        _t(spark, tables_dir, "rating_lines"),
        _t(spark, tables_dir, "tag_lines"),
    )


FULL_REFRESH_JOB_SQL = f"""
WITH pm AS (SELECT * FROM ({q.parsed_movie_lines()}) WHERE ok),
     pr AS (SELECT * FROM ({q.parsed_rating_lines()}) WHERE ok),
     pt AS (SELECT * FROM ({q.parsed_tag_lines()}) WHERE ok)
SELECT 'movies' AS "table", count(*) AS rows FROM pm
UNION ALL SELECT 'ratings', count(*) FROM pr
UNION ALL SELECT 'tags', count(*) FROM pt
UNION ALL {q.statistics_counts_sql('pm', 'pr', '"table"')}
"""


def replace_ratings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store ratings as a table, then replace it with a relation read from itself; returns
    the stored contents."""
    store = jobs.new_store(spark, "replace")
    store.replace("ratings", _t(spark, tables_dir, "ratings"))
    return store.replace("ratings", store.read("ratings"))


REPLACE_RATINGS_TABLE_SQL = 'SELECT uid, mid, score, "timestamp" FROM ratings'


def tag_append_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store tags, then append the parsed tag lines; returns the stored table."""
    store = jobs.new_store(spark, "tag-append")
    store.replace("tags", _t(spark, tables_dir, "tags"))
    return jobs.append_tag_lines(store, _t(spark, tables_dir, "tag_lines"))


TAG_APPEND_JOB_SQL = f"""
SELECT uid, mid, tag, "timestamp" FROM tags
UNION ALL
SELECT uid, mid, tag, "timestamp" FROM ({q.parsed_tag_lines()}) WHERE ok
"""


def incremental_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build per-movie totals from ratings, then fold the raw rating lines in as a batch
    (twice, to show that a repeated batch changes nothing); returns ``(mid, cnt, avg)``."""
    store = jobs.new_store(spark, "totals")
    jobs.build_movie_totals(store, _t(spark, tables_dir, "ratings"))
    batch_id = table_path(tables_dir, "rating_lines")
    lines = _t(spark, tables_dir, "rating_lines")
    jobs.fold_rating_batch(store, lines, batch_id)
    return jobs.fold_rating_batch(store, lines, batch_id)


INCREMENTAL_MOVIE_STATS_SQL = f"""
SELECT mid, count(*) AS cnt, avg(score) AS avg FROM (
  SELECT mid, score FROM ratings
  UNION ALL
  SELECT mid, score FROM ({q.parsed_rating_lines()}) WHERE ok)
GROUP BY mid
"""


# -- documents ------------------------------------------------------------------------

def enrichment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one movie document per mid with its '|'-joined distinct tags."""
    store = jobs.new_store(spark, "documents")
    return jobs.publish_movie_documents(store, _t(spark, tables_dir, "movies"), _t(spark, tables_dir, "tags"))


def movie_document_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the movies as documents, then apply the movie change batch (latest change
    per mid wins, whole row); returns the stored documents."""
    store = jobs.new_store(spark, "upsert")
    store.replace(jobs.MOVIE_DOCUMENTS, _t(spark, tables_dir, "movies"))
    return jobs.apply_movie_changes(store, _t(spark, tables_dir, "movie_updates"))


MOVIE_DOCUMENT_UPSERT_SQL = f"""
WITH winners AS (
  SELECT DISTINCT ON (mid) {_MOVIE_COLS} FROM movie_updates
  WHERE mid IS NOT NULL ORDER BY mid, seq DESC)
SELECT {_MOVIE_COLS} FROM movies WHERE mid NOT IN (SELECT mid FROM winners)
UNION ALL
SELECT {_MOVIE_COLS} FROM winners
"""


def portable_statistics_job(spark: SparkSession, tables_dir: str, fmt: str = "json") -> DataFrame:
    """Export ratings and movies in a format, compute the statistics from there and publish them in
    the same format; returns every published figure."""
    folder = new_store_root(spark, "portable")
    source = portable.Place(fmt, path=folder + "/source/{table}")
    for table in ("ratings", "movies"):
        write_sink(_t(spark, tables_dir, table), **source.of(table))
    return portable.publish_statistics(spark, source, portable.Place(fmt, path=folder + "/published/{table}"))


PORTABLE_STATISTICS_JOB_SQL = f"""
WITH months AS (SELECT mid, score, {q.year_month_utc()} AS yearmonth FROM ratings)
SELECT 'rate_more_movies' AS result, mid, CAST(NULL AS INTEGER) AS yearmonth, CAST(NULL AS VARCHAR) AS genres,
       CAST(NULL AS INTEGER) AS rank, CAST(count(*) AS DOUBLE) AS value
FROM ratings GROUP BY mid
UNION ALL SELECT 'rate_more_recently_movies', mid, yearmonth, NULL, NULL, count(*) FROM months GROUP BY mid, yearmonth
UNION ALL SELECT 'average_movies', mid, NULL, NULL, NULL, avg(score) FROM ratings GROUP BY mid
UNION ALL SELECT 'genres_top_movies', rid, NULL, genres, rank, score FROM ({q.leaderboard_sql(GENRE_LABELS)})
"""


# -- upkeep ---------------------------------------------------------------------------

def _stored(spark: SparkSession, tables_dir: str, name: str) -> TableStore:
    """A store that holds movies, ratings and tags, their lookup copies, documents and statistics."""
    store = jobs.new_store(spark, name)
    store.replace_all({table: _t(spark, tables_dir, table) for table in ("movies", "ratings", "tags")})
    stored = jobs.Staged({table: (entry, store.read(table).schema) for table, entry in store.folders().items()})
    jobs.stage_lookup_copies(store, stored).commit(store)
    jobs.publish_movie_documents(store, store.read("movies"), store.read("tags"))
    jobs.refresh_statistics(store, store.read("movies"), store.read("ratings"))
    return store


def daily_update_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply a delivery of movie changes, rating lines and tag lines to the stored tables; returns
    (mid, cnt, avg, tags) of every movie, from the updated documents and statistics."""
    store = _stored(spark, tables_dir, "daily-update")
    delivery = [_t(spark, tables_dir, name) for name in ("movie_updates", "rating_lines", "tag_lines")]
    return upkeep.daily_update(store, *delivery, delivery="first")


_TAG_SUMMARIES = """
SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags
FROM (SELECT DISTINCT mid, tag FROM {tags} WHERE tag IS NOT NULL) GROUP BY mid
"""

DAILY_UPDATE_JOB_SQL = f"""
WITH all_ratings AS (
  SELECT mid, score FROM ratings UNION ALL SELECT mid, score FROM ({q.parsed_rating_lines()}) WHERE ok),
all_tags AS (SELECT mid, tag FROM tags UNION ALL SELECT mid, tag FROM ({q.parsed_tag_lines()}) WHERE ok)
SELECT mid, coalesce(cnt, 0) AS cnt, avg, tags
FROM (SELECT mid FROM movies UNION SELECT mid FROM movie_updates WHERE mid IS NOT NULL)
LEFT JOIN (SELECT mid, count(*) AS cnt, avg(score) AS avg FROM all_ratings GROUP BY mid) USING (mid)
LEFT JOIN ({_TAG_SUMMARIES.format(tags='all_tags')}) USING (mid)
"""


def forget_users_job(spark: SparkSession, tables_dir: str, uids: DataFrame | None = None) -> DataFrame:
    """Erase users (by default those whose uid is divisible by 10) from every stored table, lookup copy
    and result; returns what was removed and what is left for each movie."""
    store = _stored(spark, tables_dir, "forget-users")
    if uids is None:
        raters = store.read("ratings").select("uid").union(store.read("tags").select("uid"))
        uids = raters.where("uid % 10 = 0").distinct()
    return upkeep.forget_users(store, uids)[0]


FORGET_USERS_JOB_SQL = f"""
WITH left_ratings AS (SELECT * FROM ratings WHERE uid % 10 <> 0), left_tags AS (SELECT * FROM tags WHERE uid % 10 <> 0)
SELECT mid, coalesce(ratings_removed, 0) AS ratings_removed, coalesce(tags_removed, 0) AS tags_removed,
       coalesce(cnt, 0) AS cnt, avg, tags
FROM (SELECT mid FROM ratings UNION SELECT mid FROM tags)
LEFT JOIN (SELECT mid, count(*) AS ratings_removed FROM ratings WHERE uid % 10 = 0 GROUP BY mid) USING (mid)
LEFT JOIN (SELECT mid, count(*) AS tags_removed FROM tags WHERE uid % 10 = 0 GROUP BY mid) USING (mid)
LEFT JOIN (SELECT mid, count(*) AS cnt, avg(score) AS avg FROM left_ratings GROUP BY mid) USING (mid)
LEFT JOIN ({_TAG_SUMMARIES.format(tags='left_tags')}) USING (mid)
"""


# -- catalogue ------------------------------------------------------------------------

SEARCHES = ("time travel", "The Silent HARBOR", "based on a true story", "très drôle", "submarine")


def movie_search_job(spark: SparkSession, tables_dir: str, searches=SEARCHES) -> DataFrame:
    """Publish the movie documents with an index of their words, then answer text searches from it with
    the ten best matching movies each."""
    store = jobs.new_store(spark, "search")
    catalogue.publish_searchable_documents(store, _t(spark, tables_dir, "movies"), _t(spark, tables_dir, "tags"))
    return catalogue.search_movies(store, searches)


def _words_sql(text: str) -> str:
    return f"unnest(regexp_extract_all(lower({text}), '[\\p{{L}}\\p{{M}}\\p{{N}}]+'))"


MOVIE_SEARCH_JOB_SQL = f"""
WITH parts AS (
  SELECT mid, 1 AS part, name AS value FROM movies UNION SELECT mid, 2, "describe" FROM movies
  UNION SELECT mid, 3, actors FROM movies UNION SELECT mid, 4, directors FROM movies
  UNION SELECT mid, 5, tag FROM tags WHERE mid IN (SELECT mid FROM movies)),
words AS (SELECT mid, {_words_sql('value')} AS word FROM parts),
counts AS (SELECT mid, word, count(*) AS tf FROM words GROUP BY mid, word),
sizes AS (SELECT mid, coalesce(sum(tf), 0) AS len FROM (SELECT DISTINCT mid FROM movies) LEFT JOIN counts USING (mid) GROUP BY mid),
facts AS (SELECT count(*) AS total, avg(len) AS average FROM sizes),
holders AS (SELECT word, count(*) AS n FROM counts GROUP BY word),
searches AS (SELECT DISTINCT search, {_words_sql('search')} AS word FROM (SELECT unnest({list(SEARCHES)}) AS search)),
scores AS (
  SELECT search, mid, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * len / average)), 6) AS score
  FROM searches JOIN counts USING (word) JOIN holders USING (word) JOIN sizes USING (mid), facts GROUP BY search, mid)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, mid) AS rank, mid, score
FROM scores QUALIFY rank <= 10
"""


def tag_cleanup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace every stored tag by the most used spelling of it, in tags, lookup copies and movie
    documents; returns (tag, kept, rows) for each tag as it was."""
    store = jobs.new_store(spark, "tag-cleanup")
    store.replace_all({table: _t(spark, tables_dir, table) for table in ("movies", "tags")})
    return catalogue.clean_up_tags(store)


def load_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that a load of the raw lines would keep, remove and add for each table and movie."""
    names = ("movies", "ratings", "tags", "movie_lines", "rating_lines", "tag_lines")
    return catalogue.preview_load(*[_t(spark, tables_dir, name) for name in names])[0]


def _preview_sql(table: str, columns: str, parsed: str) -> str:
    return f"""
SELECT '{table}' AS "table", mid, sum(least(old, new))::BIGINT AS kept, sum(greatest(old - new, 0))::BIGINT AS removed,
       sum(greatest(new - old, 0))::BIGINT AS added
FROM (SELECT {columns}, sum(old) AS old, sum(new) AS new
      FROM (SELECT {columns}, 1 AS old, 0 AS new FROM {table} UNION ALL SELECT {columns}, 0, 1 FROM ({parsed}) WHERE ok)
      GROUP BY {columns})
GROUP BY mid"""


LOAD_PREVIEW_JOB_SQL = " UNION ALL ".join(
    [
        _preview_sql("movies", _MOVIE_COLS, q.parsed_movie_lines()),
        _preview_sql("ratings", 'uid, mid, score, "timestamp"', q.parsed_rating_lines()),
        _preview_sql("tags", 'uid, mid, tag, "timestamp"', q.parsed_tag_lines()),
    ]
)


# -- lookups --------------------------------------------------------------------------

def _lookup(spark: SparkSession, tables_dir: str, table: str, key: str, split_by: str, ids) -> DataFrame:
    store = jobs.new_store(spark, f"lookup-{table}-{key}")
    name, entry = stage_clustered_copy(store, table, _t(spark, tables_dir, table), key, split_by)
    publish_copy(store, name, entry)
    if callable(ids):
        # the parameter is chosen from the data: one id, taken to the driver as a value
        ids = [row[0] for row in ids(_t(spark, tables_dir, table)).collect()]
    return lookup(spark, store, clustered_copy_name(table, key), ids)


def most_active_user(rows: DataFrame) -> DataFrame:
    """The uid with the most rows (smallest on ties), as a one-row relation."""
    counts = rows.groupBy("uid").count()
    return counts.orderBy(F.col("count").desc(), F.col("uid").asc()).limit(1).select("uid")


def ratings_of_movies(spark: SparkSession, tables_dir: str, mids=(7,)) -> DataFrame:
    """Ratings of the given movies, read from the mid-clustered copy."""
    return _lookup(spark, tables_dir, "ratings", "mid", "uid", list(mids))


RATINGS_OF_MOVIES_SQL = 'SELECT uid, mid, score, "timestamp" FROM ratings WHERE mid IN (7)'


def ratings_of_users(spark: SparkSession, tables_dir: str, uids=None) -> DataFrame:
    """Ratings by the given users (default: the most active one), from the uid-clustered copy."""
    return _lookup(spark, tables_dir, "ratings", "uid", "mid", uids if uids is not None else most_active_user)


RATINGS_OF_USERS_SQL = """
SELECT uid, mid, score, "timestamp" FROM ratings
WHERE uid = (SELECT uid FROM ratings GROUP BY uid ORDER BY count(*) DESC, uid LIMIT 1)
"""


def tags_of_movies(spark: SparkSession, tables_dir: str, mids=(7,)) -> DataFrame:
    """Tags of the given movies, from the mid-clustered copy."""
    return _lookup(spark, tables_dir, "tags", "mid", "uid", list(mids))


TAGS_OF_MOVIES_SQL = 'SELECT uid, mid, tag, "timestamp" FROM tags WHERE mid IN (7)'


def tags_of_users(spark: SparkSession, tables_dir: str, uids=None) -> DataFrame:
    """Tags by the given users (default: the most active tagger), from the uid-clustered copy."""
    return _lookup(spark, tables_dir, "tags", "uid", "mid", uids if uids is not None else most_active_user)


TAGS_OF_USERS_SQL = """
SELECT uid, mid, tag, "timestamp" FROM tags
WHERE uid = (SELECT uid FROM tags GROUP BY uid ORDER BY count(*) DESC, uid LIMIT 1)
"""


def movies_by_id(spark: SparkSession, tables_dir: str, mids=(7,)) -> DataFrame:
    """Movie rows of the given ids, from the mid-clustered copy."""
    return _lookup(spark, tables_dir, "movies", "mid", "name", list(mids))


MOVIES_BY_ID_SQL = f"SELECT {_MOVIE_COLS} FROM movies WHERE mid IN (7)"
