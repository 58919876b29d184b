"""Totals of groups joined back to their members."""

from pyspark.sql import functions as F

from reelstats.llm.groups import with_plain_totals


def test_a_very_frequent_key_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    }
    earlier = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(0, 90_000, 1, 6).select("id", F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id")).alias("key"))
        found = with_plain_totals(rows.union(spark.sql("SELECT 5L, NULL")), "key", {"size": F.count(F.lit(1))})
        sizes = found.groupBy("size").agg(F.count("id"), F.max("id"))
        assert sorted(map(tuple, sizes.collect())) == [(1, 30_000, 89_997), (60_000, 60_000, 89_999)]
        assert "skew=true" in sizes._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in earlier.items():
            spark.conf.set(name, value)
