"""Calendar months of Unix epoch seconds in a named time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def local_epoch_seconds(epoch_seconds: Column, zone: str = "UTC") -> Column:
    """Epoch seconds shifted by ``zone``'s offset at that instant (its own rules, daylight
    saving included), i.e. the wall-clock time in ``zone`` counted as if it were UTC.

    ``from_utc_timestamp`` and ``unix_seconds`` work on instants, so the session time zone
    does not enter the result.
    """
    if zone.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return epoch_seconds
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), zone))


def local_time(epoch_seconds: Column, zone: str = "UTC") -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of epoch seconds in ``zone``, built from a zone-free
    epoch so that neither the session nor the machine time zone enters the result."""
    return F.timestamp_add("SECOND", local_epoch_seconds(epoch_seconds, zone), F.expr(_EPOCH_NTZ))


def year_month(epoch_seconds: Column, zone: str = "UTC") -> Column:
    """``year * 100 + month`` of the calendar month holding ``epoch_seconds`` in ``zone``;
    null for a null time."""
    t = local_time(epoch_seconds, zone)
    return (F.year(t) * 100 + F.month(t)).cast("int")


MONTH_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(ts BIGINT, zone STRING) RETURNS INT
RETURN CAST(
  year(timestampadd(SECOND, unix_seconds(from_utc_timestamp(timestamp_seconds(ts), zone)),
                    TIMESTAMP_NTZ '1970-01-01 00:00:00')) * 100
  + month(timestampadd(SECOND, unix_seconds(from_utc_timestamp(timestamp_seconds(ts), zone)),
                       TIMESTAMP_NTZ '1970-01-01 00:00:00'))
  AS INT)
"""


def register_month_function(spark: SparkSession, name: str = "year_month") -> str:
    """Register ``name(epoch_seconds, zone)`` for SQL text.

    It is a SQL function, so Catalyst inlines it into the plan: no Python worker runs.
    """
    spark.sql(MONTH_FUNCTION_SQL.format(name=name))
    return name
