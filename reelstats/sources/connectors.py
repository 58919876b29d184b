"""Reading and writing through any Spark data source by format name and options.

Stored tables may live in a document database or a search index as well as in files.
Their public Spark connectors are used the same way as any other source: a format name
plus options (for example a connection ``uri`` and ``collection``, or ``es.nodes``
and ``es.mapping.id`` for keyed documents). These helpers keep the declared schemas and
the keyed-document rule; the connectors themselves are not bundled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.schemas import bind


SCHEMA_ON_READ = ("json", "csv", "text")


def read_source(
    spark: SparkSession,
    fmt: str,
    options: Mapping[str, str] | None = None,
    schema: T.StructType | None = None,
    path: str | None = None,
) -> DataFrame:
    """Load a relation from a data source and bind it to ``schema`` (extra columns such as
    a database's own ids are dropped; a missing or non-castable column fails).

    Text formats (JSON, CSV) are read with the declared schema instead of inferring one.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if schema is not None and fmt.lower() in SCHEMA_ON_READ:
        reader = reader.schema(schema)
    df = reader.load(path) if path else reader.load()
    return bind(df, schema) if schema is not None else df


def write_sink(
    df: DataFrame,
    fmt: str,
    options: Mapping[str, str] | None = None,
    mode: str = "overwrite",
    path: str | None = None,
) -> None:
    """Write a relation to a data source (``overwrite`` replaces, ``append`` adds)."""
    writer = df.write.format(fmt).options(**dict(options or {})).mode(mode)
    if path:
        writer.save(path)
    else:
        writer.save()


def one_document_per_key(df: DataFrame, key: str, order: str | None = None) -> DataFrame:
    """Keep one row per key before a keyed write, so the stored document does not depend on
    which duplicate a sink happens to write last: the row with the greatest ``order``
    value, or the smallest row when no order column is given. Rows with a null key are
    dropped (a keyed store cannot hold them)."""
    cols = [c for c in df.columns if c != key]
    valid = df.filter(F.col(key).isNotNull())
    if order:
        picked = valid.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_doc"))
    else:
        picked = valid.groupBy(key).agg(F.min(F.struct(*cols)).alias("_doc"))
    return picked.select(key, *[F.col("_doc")[c].alias(c) for c in cols])


def write_documents(
    df: DataFrame,
    key: str,
    fmt: str,
    options: Mapping[str, str] | None = None,
    mode: str = "append",
    path: str | None = None,
    order: str | None = None,
) -> None:
    """Keyed document write: one document per key; a sink that upserts by id (set through
    its options) replaces whole documents with the same id and keeps the others."""
    write_sink(one_document_per_key(df, key, order), fmt, options, mode, path)
