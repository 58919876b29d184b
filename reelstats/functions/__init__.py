"""Column expressions shared by the operators: field parsing, calendar months, genre
label matching and score ordering. All are built-in Spark expressions (no Python UDFs)."""

from reelstats.functions.genres import matching_labels
from reelstats.functions.order import score_desc_nan_null_last
from reelstats.functions.text import (
    control_trim,
    decimal_double,
    split_fields,
    strict_int,
)
from reelstats.functions.time import register_month_function, year_month

__all__ = [
    "control_trim",
    "decimal_double",
    "matching_labels",
    "register_month_function",
    "score_desc_nan_null_last",
    "split_fields",
    "strict_int",
    "year_month",
]
