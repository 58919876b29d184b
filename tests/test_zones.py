"""Calendar months in zones with daylight saving and unusual offsets agree with DuckDB's
time zone rules, whatever the session's own zone."""

import pytest
from pyspark.sql import functions as F

from reelstats.functions.time import register_month_function, year_month
from reelstats.plans import sql_parts as q
from reelstats.sources.read import read_table
from tests.compare import assert_same

ZONES = ["America/New_York", "Europe/London", "Australia/Lord_Howe", "Asia/Kathmandu", "Pacific/Chatham"]


@pytest.mark.parametrize("zone", ZONES)
def test_months_in_zone(spark, odd, zone):
    ratings = read_table(spark, odd, "ratings")
    got = ratings.select("mid", "timestamp", year_month(F.col("timestamp"), zone).alias("yearmonth"))
    sql = f'SELECT mid, "timestamp", {q.year_month_zone(zone)} AS yearmonth FROM ratings'
    assert_same(got, odd, sql)


@pytest.mark.parametrize("zone", ZONES)
def test_month_boundaries_in_zone(spark, zone):
    # Instants around local month starts, made up for this test: every local midnight on
    # the first of a month between 1995 and 2020, and one second before it.
    from datetime import datetime
    from zoneinfo import ZoneInfo

    tz = ZoneInfo(zone)
    instants = []
    for year in range(1995, 2021):
        for month in range(1, 13):
            start = int(datetime(year, month, 1, tzinfo=tz).timestamp())
            instants += [(start, year * 100 + month)]
            prev = (year * 100 + month - 1) if month > 1 else ((year - 1) * 100 + 12)
            instants += [(start - 1, prev)]
    df = spark.createDataFrame(instants, "ts int, expected int")
    fn = register_month_function(spark, "ym_test")
    bad = df.filter(
        (year_month(F.col("ts"), zone) != F.col("expected"))
        | (F.expr(f"{fn}(ts, '{zone}')") != F.col("expected"))
    )
    assert bad.count() == 0
