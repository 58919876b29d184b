"""Key-clustered copies of a table for fast lookups by id.

A copy is written in bucket folders: ``_bucket = pmod(xxhash64(key), buckets)``, one
folder per bucket, rows sorted by key inside each file. A lookup computes the buckets of
its ids, so Spark reads only those folders (partition pruning), and the key range pushed
into the Parquet scan skips row groups inside them.

Writing needs no sampling pass over the data. The shuffle is a rebalance on the bucket
column: adaptive execution sizes the write tasks from the measured shuffle, merging small
buckets into one task and splitting a bucket that holds a very frequent key over several
tasks, each writing its own file in the key's bucket folder.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.sources.store import TableStore

BUCKET = "_bucket"


def clustered_copy_name(table: str, key: str) -> str:
    return f"{table}_by_{key}"


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def default_buckets(spark: SparkSession) -> int:
    """``spark.reelstats.lookup.buckets`` if set, else one bucket per shuffle partition of
    the session, so bucket folders follow the size the cluster is tuned for."""
    configured = spark.conf.get("spark.reelstats.lookup.buckets", None)
    return max(1, int(configured or spark.conf.get("spark.sql.shuffle.partitions")))


def clustered(df: DataFrame, key: str, split_by: str | None, buckets: int) -> DataFrame:
    """``df`` with a bucket column, rebalanced on it and sorted by key (then ``split_by``)
    within each write task."""
    with_bucket = df.withColumn(BUCKET, bucket_of(F.col(key), buckets))
    order = [BUCKET, key] + ([split_by] if split_by else [])
    return with_bucket.hint("rebalance", BUCKET).sortWithinPartitions(*order)


def stage_clustered_copy(
    store: TableStore,
    table: str,
    df: DataFrame,
    key: str,
    split_by: str | None = None,
    buckets: int | None = None,
) -> tuple[str, tuple[list[str], T.StructType, dict]]:
    """Write a clustered copy without publishing it; returns (copy name, commit entry).

    The recorded schema carries the bucket column. Publish the copy with
    ``copy_meta(key, buckets)`` as its table facts; ``lookup`` reads them.
    """
    buckets = buckets or default_buckets(store.spark)
    name = clustered_copy_name(table, key)
    rel = store.stage(name, clustered(df, key, split_by, buckets), partition_by=[BUCKET])
    schema = T.StructType(list(df.schema.fields) + [T.StructField(BUCKET, T.IntegerType())])
    return name, ([rel], schema, copy_meta(key, buckets))


def copy_meta(key: str, buckets: int) -> dict:
    return {"key": key, "buckets": buckets}


def publish_copy(store: TableStore, name: str, entry) -> None:
    rels, schema, meta = entry
    store.commit(replace={name: (rels, schema)}, meta={name: meta})


def read_copy(store: TableStore, name: str) -> tuple[DataFrame, str, int]:
    """The copy with its bucket column, its key and its bucket count."""
    meta = store.meta(name)
    return store.read(name), meta["key"], int(meta["buckets"])


def lookup(spark: SparkSession, store: TableStore, name: str, ids: Iterable[int] | DataFrame) -> DataFrame:
    """Rows of the copy whose key is in ``ids`` (a collection or a one-column relation),
    without the bucket column.

    The ids' bucket numbers, of which there are at most as many as the copy has buckets, and
    their smallest and largest value limit the scan; a semi join then picks the rows.
    """
    copy, key, buckets = read_copy(store, name)
    key_type = copy.schema[key].dataType
    if not isinstance(ids, DataFrame):
        schema = T.StructType([T.StructField(key, key_type)])
        ids = spark.createDataFrame([(int(i),) for i in ids], schema)
    wanted = ids.select(F.col(ids.columns[0]).cast(key_type).alias(key)).where(F.col(key).isNotNull())
    folders, low, high = wanted.agg(F.collect_set(bucket_of(F.col(key), buckets)), F.min(key), F.max(key)).first()
    in_range = F.col(key) == low if low == high else F.col(key).between(low, high)
    near = copy.where(F.col(BUCKET).isin(sorted(folders)) & in_range)
    return near.join(wanted, key, "left_semi").select(*[c for c in copy.columns if c != BUCKET])
