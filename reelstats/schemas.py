"""Declared schemas of the stored tables and the default genre label lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MOVIE_TEXT_COLUMNS = (
    "name",
    "describe",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
)
MOVIE_COLUMNS = ("mid",) + MOVIE_TEXT_COLUMNS

MOVIES = T.StructType(
    [T.StructField("mid", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MOVIE_TEXT_COLUMNS]
)

RATINGS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.IntegerType()),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.IntegerType()),
    ]
)

MOVIE_UPDATES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
    ]
    + list(MOVIES.fields)
)

RATING_FEED = T.StructType(list(RATINGS.fields) + [T.StructField("received_at", T.TimestampType())])

LINES = T.StructType([T.StructField("value", T.StringType())])

SCHEMAS = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "tags": TAGS,
    "movie_updates": MOVIE_UPDATES,
    "rating_feed": RATING_FEED,
    "movie_lines": LINES,
    "rating_lines": LINES,
    "tag_lines": LINES,
}

# The twenty genre labels ranked by the leaderboard, with the crime label spelt correctly.
GENRE_LABELS = (
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama",
    "Family", "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery",
    "Romance", "Science", "Tv", "Thriller", "War", "Western",
)

# The same twenty labels with the crime label spelt "Ccrime", as some existing
# leaderboards were built; it matches no crime film. Kept to reproduce those results.
REFERENCE_GENRE_LABELS = (
    "Action", "Adventure", "Animation", "Comedy", "Ccrime", "Documentary", "Drama",
    "Family", "Fantasy", "Foreign", "History", "Horror", "Music", "Mystery",
    "Romance", "Science", "Tv", "Thriller", "War", "Western",
)


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind a relation to a declared schema.

    Selects exactly the declared columns in declared order and casts each to its declared
    type. A missing column fails analysis; extra columns are dropped; a column whose type
    cannot be cast fails the run (the cast is strict whatever the session's ANSI setting).
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; have {df.columns}")
    out = []
    for field in schema.fields:
        col = df[field.name]
        if df.schema[field.name].dataType.simpleString() != field.dataType.simpleString():  # whatever may be null
            if not _castable(df.schema[field.name].dataType, field.dataType):
                raise TypeError(
                    f"column {field.name} of type {df.schema[field.name].dataType.simpleString()}"
                    f" cannot become {field.dataType.simpleString()}"
                )
            col = col.cast(field.dataType)
        out.append(col.alias(field.name))
    return df.select(*out)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _castable(src: T.DataType, dst: T.DataType) -> bool:
    """Up-casts that never lose information, plus timestamp flavours."""
    if isinstance(dst, T.LongType):
        return isinstance(src, _NUMERIC)
    if isinstance(dst, T.IntegerType):
        return isinstance(src, (T.ByteType, T.ShortType, T.IntegerType))
    if isinstance(dst, T.DoubleType):
        return isinstance(src, _NUMERIC + (T.FloatType, T.DoubleType))
    if isinstance(dst, T.StringType):
        return isinstance(src, T.StringType)
    if isinstance(dst, (T.TimestampType, T.TimestampNTZType)):
        return isinstance(src, (T.TimestampType, T.TimestampNTZType))
    return src == dst
