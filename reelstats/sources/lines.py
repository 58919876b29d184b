"""Parsing raw delimited lines into typed rows, with malformed lines set aside.

Each parser is a short chain of projections over the line relation (split, trim, strict
number checks) built from Spark expressions, so it runs inside whole-stage code generation
with no Python worker. The result carries the typed columns, the original line for
malformed rows, and a ``status`` column, so that one scan of the raw text can feed both
the typed table and the quarantine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.text import control_trim, decimal_double, split_fields, strict_int
from reelstats.schemas import MOVIE_TEXT_COLUMNS, MOVIES, RATINGS, TAGS

LOADED = "loaded"
REJECTED = "rejected"


@dataclass(frozen=True)
class Parsed:
    """A parsed line relation: ``rows`` are typed well-formed rows, ``rejects`` the
    malformed lines with their text, ``both`` the combined form with a ``status`` column."""

    both: DataFrame
    columns: tuple[str, ...]
    source: str

    @property
    def rows(self) -> DataFrame:
        return self.both.filter(F.col("status") == LOADED).select(*self.columns)

    @property
    def rejects(self) -> DataFrame:
        return self.both.filter(F.col("status") == REJECTED).select("input", "line")


def _parse(
    lines: DataFrame,
    delimiter: str,
    n_fields: int,
    build: Callable[[list[Column]], list[tuple[str, Column]]],
    required: Sequence[str],
    source: str,
    strict: bool,
) -> Parsed:
    """Split, trim and type the lines in stages, each evaluated once per line.

    The typed fields come out of a one-row generator: a filter on them (such as keeping
    only well-formed rows) then stays above it, instead of Catalyst copying the whole
    parse expression into the filter and evaluating it twice.
    """
    split = lines.select("value", split_fields(F.col("value"), delimiter).alias("_fields"))
    trimmed = split.select(
        "value",
        F.size("_fields").alias("_n"),
        *[control_trim(F.get(F.col("_fields"), i)).alias(f"_f{i}") for i in range(n_fields)],
    )
    typed = build([F.col(f"_f{i}") for i in range(n_fields)])
    row = F.struct(*[col.alias(name) for name, col in typed])
    parsed = trimmed.select("value", "_n", F.inline(F.array(row)))
    ok = F.col("_n") >= n_fields
    for name in required:
        ok = ok & F.col(name).isNotNull()
    parsed = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    if strict:
        rejected = F.raise_error(F.concat(F.lit(f"malformed {source} line: "), F.col("value")))
    else:
        rejected = F.lit(REJECTED)
    both = parsed.select(
        *[F.when(F.col("_ok"), F.col(name)).alias(name) for name, _ in typed],
        F.when(~F.col("_ok"), F.lit(source)).alias("input"),
        F.when(~F.col("_ok"), F.col("value")).alias("line"),
        F.when(F.col("_ok"), F.lit(LOADED)).otherwise(rejected).alias("status"),
    )
    return Parsed(both=both, columns=tuple(name for name, _ in typed), source=source)


def parse_movie_lines(lines: DataFrame, strict: bool = False, source: str = "movies") -> Parsed:
    """``mid^name^describe^timelong^issue^shoot^language^genres^actors^directors``.

    Fewer than ten fields or a mid that is not a 32-bit integer make a line malformed;
    fields after the tenth are ignored; text fields are trimmed and never null.
    """

    def build(f: list[Column]) -> list[tuple[str, Column]]:
        return [("mid", strict_int(f[0]).cast("bigint"))] + [
            (name, f[i + 1]) for i, name in enumerate(MOVIE_TEXT_COLUMNS)
        ]

    return _parse(lines, "^", len(MOVIES.names), build, ["mid"], source, strict)


def parse_rating_lines(lines: DataFrame, strict: bool = False, source: str = "ratings") -> Parsed:
    """``uid,mid,score,timestamp`` with strict integers and a decimal or NaN/Infinity score."""

    def build(f: list[Column]) -> list[tuple[str, Column]]:
        return [
            ("uid", strict_int(f[0]).cast("bigint")),
            ("mid", strict_int(f[1]).cast("bigint")),
            ("score", decimal_double(f[2])),
            ("timestamp", strict_int(f[3])),
        ]

    return _parse(lines, ",", len(RATINGS.names), build, RATINGS.names, source, strict)


def parse_tag_lines(lines: DataFrame, strict: bool = False, source: str = "tags") -> Parsed:
    """``uid,mid,tag,timestamp``; quotes are ordinary characters, so a comma inside a tag
    shifts the fields. The tag is the trimmed third field, possibly empty."""

    def build(f: list[Column]) -> list[tuple[str, Column]]:
        return [
            ("uid", strict_int(f[0]).cast("bigint")),
            ("mid", strict_int(f[1]).cast("bigint")),
            ("tag", f[2]),
            ("timestamp", strict_int(f[3])),
        ]

    return _parse(lines, ",", len(TAGS.names), build, ["uid", "mid", "timestamp"], source, strict)
