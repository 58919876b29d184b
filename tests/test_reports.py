"""Every read-only report equals its reference SQL evaluated by DuckDB."""

import pytest

from reelstats.plans import reports
from tests.compare import assert_same

PAIRS = [
    ("rate_more_movies", "RATE_MORE_MOVIES_SQL"),
    ("average_movies", "AVERAGE_MOVIES_SQL"),
    ("rate_more_recently_movies", "RATE_MORE_RECENTLY_MOVIES_SQL"),
    ("rating_year_month", "RATING_YEAR_MONTH_SQL"),
    ("monthly_counts_in_zone", "MONTHLY_COUNTS_IN_ZONE_SQL"),
    ("movie_rating_stats", "MOVIE_RATING_STATS_SQL"),
    ("ratings_per_user", "RATINGS_PER_USER_SQL"),
    ("most_rated_movies", "MOST_RATED_MOVIES_SQL"),
    ("best_rated_movies", "BEST_RATED_MOVIES_SQL"),
    ("monthly_top_movies", "MONTHLY_TOP_MOVIES_SQL"),
    ("recent_most_rated_movies", "RECENT_MOST_RATED_MOVIES_SQL"),
    ("genre_leaderboard", "GENRE_LEADERBOARD_SQL"),
    ("genre_leaderboard_reference_labels", "GENRE_LEADERBOARD_REFERENCE_LABELS_SQL"),
    ("genre_top_movies_nested", "GENRE_TOP_MOVIES_NESTED_SQL"),
    ("movie_scores", "MOVIE_SCORES_SQL"),
    ("genre_matches", "GENRE_MATCHES_SQL"),
    ("genre_monthly_counts", "GENRE_MONTHLY_COUNTS_SQL"),
    ("genre_stats", "GENRE_STATS_SQL"),
    ("user_genre_profile", "USER_GENRE_PROFILE_SQL"),
    ("movie_tag_summary", "MOVIE_TAG_SUMMARY_SQL"),
    ("movies_with_tags", "MOVIES_WITH_TAGS_SQL"),
    ("user_tag_summary", "USER_TAG_SUMMARY_SQL"),
    ("tag_counts", "TAG_COUNTS_SQL"),
    ("orphan_ratings", "ORPHAN_RATINGS_SQL"),
    ("orphan_tags", "ORPHAN_TAGS_SQL"),
    ("unrated_movies", "UNRATED_MOVIES_SQL"),
    ("duplicate_movie_ids", "DUPLICATE_MOVIE_IDS_SQL"),
    ("repeated_ratings", "REPEATED_RATINGS_SQL"),
    ("ingest_movies", "INGEST_MOVIES_SQL"),
    ("ingest_ratings", "INGEST_RATINGS_SQL"),
    ("ingest_tags", "INGEST_TAGS_SQL"),
    ("rejected_lines", "REJECTED_LINES_SQL"),
    ("monthly_active_users", "MONTHLY_ACTIVE_USERS_SQL"),
    ("score_distribution", "SCORE_DISTRIBUTION_SQL"),
    ("movie_rating_span", "MOVIE_RATING_SPAN_SQL"),
]


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_report_matches_sql(spark, sf001, fn, sql):
    assert_same(getattr(reports, fn)(spark, sf001), sf001, getattr(reports, sql))


@pytest.mark.parametrize("fn,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_report_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_same(getattr(reports, fn)(spark, odd), odd, getattr(reports, sql))
