"""Streams over stored tables and exactly-once micro-batch folding into a table store.

A stream reads a table folder with the Parquet file source, so any new file dropped into
the folder is picked up, and Spark's checkpoint records which files each micro-batch
holds. Each micro-batch is folded into a ``TableStore`` by ``foreachBatch``: the batch's
outputs are staged and published together with the micro-batch id in one manifest commit.
After a stop at any point, Spark replays the unfinished micro-batch with the same files;
if its commit had already happened, the recorded id makes the replay a no-op, so nothing
is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstats.sources.store import TableStore


def table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """An unbounded relation over the Parquet files under ``path`` (a folder or file).

    The file source watches folders; a single file is given to it as a one-file pattern.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        path = f"{hpath.getParent().toString()}/{{{hpath.getName()}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def exactly_once(
    store: TableStore, stream: str, fold: Callable[[DataFrame, int], dict]
) -> Callable[[DataFrame, int], None]:
    """Wrap ``fold(batch, batch_id) -> commit arguments`` so that every micro-batch is
    published at most once, with its id, in a single commit."""

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.stream_position(stream):
            return
        commit_args = fold(batch, batch_id)
        store.commit(stream=(stream, batch_id), **commit_args)

    return process


def run(
    stream_df: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. With ``available_now`` (the default) it processes
    everything present and stops; otherwise it runs continuously on ``processing_time``."""
    writer = stream_df.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
