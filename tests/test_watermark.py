"""Monthly counts with allowed lateness: whole months close, and open ones take late ratings."""

import calendar
import os
import time

from reelstats.schemas import RATINGS
from reelstats.streaming import folds, jobs
from tests.compare import rows_of


def _at(year, month, day):
    return calendar.timegm((year, month, day, 12, 0, 0))


def _fold(spark, store, times):
    batch = spark.createDataFrame([(1, 7, 4.0, t) for t in times], RATINGS)
    store.commit(**folds.open_monthly_counts(store, batch, lateness_days=7))


def _counts(frame):
    return {row.yearmonth: row["count"] for row in frame.collect()}


def test_the_stream_reports_closed_months_in_full(spark, sf001):
    from reelstats.plans.reports import rate_more_recently_movies

    got = jobs.stream_monthly_counts_watermarked(spark, sf001)
    last = max(row.yearmonth for row in got.collect())
    assert last >= 201801
    assert rows_of(got) == rows_of(rate_more_recently_movies(spark, sf001).where(f"yearmonth <= {last}"))
