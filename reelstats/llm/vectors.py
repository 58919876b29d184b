"""Embedding columns: which vectors are usable, and batches of them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite


def to_matrix(vectors: pa.Array, width: int, dtype: type) -> np.ndarray:
    """Vectors without nulls as rows of a matrix; those shorter than ``width`` end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(vectors), width), dtype=dtype)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix
