"""Where jobs keep stored tables.

Stored tables live under a folder that the whole cluster can reach. It is taken from the
session: ``spark.reelstats.warehouse`` when set, else the session's checkpoint folder
(``spark.checkpoint.dir`` or the one set on the SparkContext), else its warehouse folder
(``spark.sql.warehouse.dir``), which always has a value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.reelstats.warehouse", None)
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return root.rstrip("/")


def new_store_root(spark: SparkSession, name: str) -> str:
    """A fresh, never used folder for one run's table store."""
    return f"{shared_root(spark)}/reelstats/{name}-{uuid.uuid4().hex[:12]}"
