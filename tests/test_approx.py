"""Approximate results stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from reelstats.operators import approx
from reelstats.functions.time import year_month
from reelstats.sources.read import read_table


def test_distinct_raters(spark, sf001, odd):
    for folder in (sf001, odd):
        ratings = read_table(spark, folder, "ratings")
        exact = ratings.groupBy("mid").agg(F.count_distinct("uid").alias("exact"))
        both = exact.join(approx.approx_distinct_raters(ratings), "mid", "full").collect()
        assert all(r.exact is not None and r.raters is not None for r in both)
        within10 = sum(abs(r.raters - r.exact) <= 0.10 * r.exact for r in both)
        assert within10 >= 0.99 * len(both)
        for r in both:
            assert r.raters >= 1
            assert abs(r.raters - r.exact) <= 0.25 * r.exact
            if r.exact <= 100:
                assert abs(r.raters - r.exact) <= 3


def test_monthly_active_users(spark, sf001):
    ratings = read_table(spark, sf001, "ratings").filter("timestamp is not null")
    months = ratings.select("uid", year_month(F.col("timestamp")).alias("yearmonth"))
    exact = months.groupBy("yearmonth").agg(F.count_distinct("uid").alias("exact"))
    both = exact.join(approx.approx_monthly_active_users(ratings), "yearmonth", "full").collect()
    for r in both:
        assert abs(r.users - r.exact) <= max(0.05 * r.exact, 2 if r.exact <= 100 else 0)


def test_median(spark, sf001, odd):
    for folder in (sf001, odd):
        ratings = read_table(spark, folder, "ratings")
        scores = {}
        for r in ratings.filter("score is not null and not isnan(score)").select("mid", "score").collect():
            scores.setdefault(r.mid, []).append(r.score)
        got = {r.mid: r.median for r in approx.approx_median_score(ratings).collect()}
        assert set(got) == set(scores)
        for mid, values in scores.items():
            values.sort()
            n = len(values)
            target = math.ceil(n / 2)
            if n <= 100:
                assert got[mid] == values[target - 1]
            else:
                lo = max(1, target - math.floor(0.01 * n))
                hi = min(n, target + math.floor(0.01 * n))
                assert values[lo - 1] <= got[mid] <= values[hi - 1]
