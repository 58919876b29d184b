"""Text-field parsing for delimited lines.

The rules are strict and identical for every input file:

* a line is split at every delimiter, after empty fields at the end of the line are dropped
  (a field of spaces is not empty);
* every field is trimmed of the characters U+0000 to U+0020 at both ends;
* an integer field is an optional sign and ASCII digits within the signed 32-bit range;
* a score is a decimal number with optional sign, fraction and exponent, or ``NaN``,
  ``Infinity`` or ``-Infinity``.

A field that breaks its rule parses to null, which marks the whole line malformed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of a field: U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

INT_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_DOUBLES = ("NaN", "Infinity", "-Infinity")


def split_fields(line: Column, delimiter: str) -> Column:
    """Split at every ``delimiter`` after dropping empty fields at the end of the line."""
    d = re.escape(delimiter)
    return F.split(F.regexp_replace(line, rf"(?:{d})+\z", ""), d, -1)


def control_trim(field: Column) -> Column:
    """Remove U+0000..U+0020 from both ends."""
    return F.btrim(field, F.lit(CONTROL_AND_SPACE))


def strict_int(field: Column) -> Column:
    """Signed 32-bit integer from trimmed text, or null when the text is not one."""
    return F.when(field.rlike(INT_PATTERN), field.try_cast("int"))


def decimal_double(field: Column) -> Column:
    """Double from trimmed text in decimal notation or NaN/Infinity/-Infinity, else null."""
    ok = field.rlike(DECIMAL_PATTERN) | field.isin(*SPECIAL_DOUBLES)
    return F.when(ok, field.try_cast("double"))
