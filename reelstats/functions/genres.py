"""Genre label matching.

A genre text matches a label when the lower-cased text contains the lower-cased label as a
substring: 'Music' matches 'Musical' and 'Science' matches 'Science Fiction' but not
'Sci-Fi'. A null genre text matches nothing.

Labels are a short fixed list, so matching is a literal array filtered per row and
exploded: a narrow, codegen-friendly step with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_labels(labels: Sequence[str]) -> list[str]:
    seen: list[str] = []
    for label in labels:
        if label not in seen:
            seen.append(label)
    return seen


def matching_labels(genres: Column, labels: Sequence[str]) -> Column:
    """Array of the labels that ``genres`` matches (empty for null genres)."""
    text = F.lower(genres)
    arr = F.array(*[F.lit(label) for label in distinct_labels(labels)])
    return F.filter(arr, lambda label: F.coalesce(text.contains(F.lower(label)), F.lit(False)))
