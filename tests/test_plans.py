"""Physical plans: no nested-loop or Cartesian joins, no Python evaluation, group limits
for top-k, pruned and pushed-down scans."""

import re

import pytest

from reelstats.plans import reports, runs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [n for n in dir(reports) if n.islower() and not n.startswith("_") and callable(getattr(reports, n))
     and n not in ("annotations", "register_month_function", "parse_movie_lines", "parse_rating_lines",
                   "parse_tag_lines", "read_table")],
)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = plan_of(getattr(reports, name)(spark, sf001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan, (name, banned)


def test_leaderboard_uses_group_limit(spark, sf001):
    df = reports.genre_leaderboard(spark, sf001)
    df._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in df._jdf.queryExecution().sparkPlan().toString()


def test_rating_count_reads_one_column(spark, sf001):
    plan = plan_of(reports.rate_more_movies(spark, sf001))
    assert "ReadSchema: struct<mid:bigint>" in plan


def test_recent_window_is_pushed_to_the_scan(spark, sf001):
    plan = plan_of(reports.recent_most_rated_movies(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp," in plan


def test_lookup_reads_only_the_ids_bucket(spark, sf001):
    plan = plan_of(runs.ratings_of_movies(spark, sf001))
    assert "PartitionFilters: [isnotnull(_bucket" in plan
    assert "PushedFilters: [IsNotNull(mid), EqualTo(mid,7)]" in plan or "In(mid, [7])" in plan


@pytest.mark.parametrize(
    "name", ["movie_rating_stats", "ratings_per_user", "movie_rating_span", "repeated_ratings", "tag_counts"]
)
def test_distinct_counts_do_not_expand_rows(spark, sf001, name):
    assert "Expand" not in plan_of(getattr(reports, name)(spark, sf001))


@pytest.mark.parametrize("name", ["repeated_ratings", "duplicate_movie_ids"])
def test_repeats_are_combined_before_the_first_shuffle(spark, sf001, name):
    """Copies of one row, however many, must not meet in one task as raw rows."""
    before_shuffle = plan_of(getattr(reports, name)(spark, sf001)).rsplit("Exchange hashpartitioning", 1)[1]
    assert "partial_count(1)" in before_shuffle
