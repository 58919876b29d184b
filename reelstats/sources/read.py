"""Reading input tables and raw text files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.schemas import LINES, SCHEMAS, bind


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` bound to the table's declared schema.

    The declared columns are selected and up-cast; a missing or non-castable column fails.
    Column pruning and filter pushdown still reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    schema = SCHEMAS.get(name)
    return bind(df, schema) if schema is not None else df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines, one ``value`` row per line.

    A Parquet path holding a ``value`` column is read as already-split lines; any other
    path is read as text files (``spark.read.text``), which keeps blank lines, unlike the
    CSV reader.
    """
    if path.endswith(".parquet"):
        return bind(spark.read.parquet(path), LINES)
    return spark.read.text(path)
