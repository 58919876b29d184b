"""Text columns in the forms that several operators compare."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACE = " \t\n\x0b\x0c\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is.

    ``lower`` does just that to a text of ASCII alone, and faster than ``translate``.
    """
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
