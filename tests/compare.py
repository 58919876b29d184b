"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
import os
from datetime import datetime

import duckdb

TABLES = (
    "movies", "ratings", "tags", "movie_lines", "rating_lines", "tag_lines", "movie_updates",
    "rating_feed", "documents", "conversations",
)


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, datetime):
        return v.timestamp()  # with or without a time zone
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_of(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same(df, tables_dir: str, sql: str):
    cols, expected = duck(tables_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = rows_of(df)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(got) == len(want), (len(got), len(want))
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, diffs[:5]
