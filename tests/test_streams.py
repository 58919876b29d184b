"""Streaming jobs reach the same final state as their batch counterparts."""

import pytest

from reelstats.streaming import jobs as streams
from tests.compare import assert_same

PAIRS = [
    ("stream_ingest_movies", "STREAM_INGEST_MOVIES_SQL"),
    ("stream_ingest_ratings", "STREAM_INGEST_RATINGS_SQL"),
    ("stream_ingest_tags", "STREAM_INGEST_TAGS_SQL"),
    ("stream_rate_more_movies", "STREAM_RATE_MORE_MOVIES_SQL"),
    ("stream_rate_more_recently_movies", "STREAM_RATE_MORE_RECENTLY_MOVIES_SQL"),
    ("stream_average_movies", "STREAM_AVERAGE_MOVIES_SQL"),
    ("stream_genre_leaderboard", "STREAM_GENRE_LEADERBOARD_SQL"),
    ("stream_movie_tag_summary", "STREAM_MOVIE_TAG_SUMMARY_SQL"),
    ("stream_movie_document_upsert", "STREAM_MOVIE_DOCUMENT_UPSERT_SQL"),
    ("stream_statistics_job", "STREAM_STATISTICS_JOB_SQL"),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_stream_matches_sql(spark, sf001, fn, sql):
    assert_same(getattr(streams, fn)(spark, sf001), sf001, getattr(streams, sql))


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_stream_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same(getattr(streams, fn)(spark, odd), odd, getattr(streams, sql))
