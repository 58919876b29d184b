"""Results do not depend on the session's ANSI mode or time zone."""

import pytest

from reelstats.plans import reports
from tests.compare import assert_same

NAMES = [
    "rate_more_recently_movies",
    "monthly_counts_in_zone",
    "ingest_ratings",
    "ingest_movies",
    "genre_stats",
    "best_rated_movies",
    "recent_most_rated_movies",
]


@pytest.fixture()
def other_settings(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_same_results_under_other_settings(other_settings, odd, name):
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same(getattr(reports, name)(other_settings, odd), odd, sql)
