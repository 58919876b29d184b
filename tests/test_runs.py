"""Writing jobs and lookups equal their reference SQL evaluated by DuckDB."""

import os

import pytest

from reelstats.plans import jobs, runs
from tests.compare import assert_same

PAIRS = [
    ("load_job", "LOAD_JOB_SQL"),
    ("statistics_job", "STATISTICS_JOB_SQL"),
    ("full_refresh_job", "FULL_REFRESH_JOB_SQL"),
    ("replace_ratings_table", "REPLACE_RATINGS_TABLE_SQL"),
    ("tag_append_job", "TAG_APPEND_JOB_SQL"),
    ("incremental_movie_stats", "INCREMENTAL_MOVIE_STATS_SQL"),
    ("movie_document_upsert", "MOVIE_DOCUMENT_UPSERT_SQL"),
    ("ratings_of_movies", "RATINGS_OF_MOVIES_SQL"),
    ("ratings_of_users", "RATINGS_OF_USERS_SQL"),
    ("tags_of_movies", "TAGS_OF_MOVIES_SQL"),
    ("tags_of_users", "TAGS_OF_USERS_SQL"),
    ("movies_by_id", "MOVIES_BY_ID_SQL"),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_run_matches_sql(spark, sf001, fn, sql):
    assert_same(getattr(runs, fn)(spark, sf001), sf001, getattr(runs, sql))


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_run_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same(getattr(runs, fn)(spark, odd), odd, getattr(runs, sql))
