"""Session settings the jobs are designed for.

Adaptive execution re-plans joins and partition counts from measured shuffle sizes: it
broadcasts a join side only when its measured size is under the threshold, coalesces small
shuffle partitions, and splits partitions of very frequent keys in joins. These are Spark's
defaults in recent versions; ``recommended_conf`` states them explicitly so a cluster
configuration that changed them is put back for these jobs.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(app_name: str = "reelstats", extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; the master, memory and the shared
    checkpoint folder come from the submitting environment."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
