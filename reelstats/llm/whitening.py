"""Whitening: embeddings projected on their principal components, each scaled to unit variance.

The mean comes from exact sums. Tasks then reduce their centred rows, block after block, to one
triangular factor by QR, and the factors are merged in a tree. The covariance itself is never formed,
so small variances keep their precision. ``bidiagonal`` takes the last factor apart on the driver; it
is as large as a vector is long, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.llm.bidiagonal import EPS, bidiagonalise, right_vectors, squared_singular_values
from reelstats.llm.vectors import is_usable, to_matrix


@dataclass
class Whitening:
    """What was learned from ``count`` vectors; the rows of ``components`` are unit vectors."""

    count: int
    sums: np.ndarray  # of each entry over all vectors; exact for whole numbers
    components: np.ndarray
    variances: np.ndarray  # along each component, in falling order
    total_variance: float

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Vectors less their mean, of which the whole part goes first so that no digits are lost."""
        whole = self.sums // max(self.count, 1)
        return (matrix - whole) - (self.sums - whole * self.count) / max(self.count, 1)

    def apply(self, matrix: np.ndarray) -> np.ndarray:
        return self.centred(matrix) @ self.components.T / np.sqrt(self.variances)


def _number_type(vectors: DataFrame, column: str) -> type:
    whole = isinstance(vectors.schema[column].dataType.elementType, T.IntegralType)
    return np.int64 if whole else np.float64


def _added_up(arrays: DataFrame) -> np.ndarray:
    """Sums, place by place, of arrays of equal length, of which each task has one."""
    places = arrays.select(F.posexplode(arrays.columns[0]).alias("place", "value"))
    rows = places.groupBy("place").agg(F.sum("value").alias("total")).orderBy("place").collect()
    return np.array([row.total for row in rows])


def _triangular(rows: np.ndarray) -> np.ndarray:
    return np.linalg.qr(rows, mode="r")


def learn_whitening(vectors: DataFrame, vector_col: str = "vector", most: int | None = None) -> Whitening:
    """The first ``most`` principal components of all usable vectors, by falling variance.

    Vectors that are null or hold null or non-finite entries take no part; a shorter vector counts as
    ending in zeros. Repeated rows count as often as they occur. There are as many components as
    directions in which the vectors differ, so none for an empty table or for equal vectors.
    """
    usable = vectors.where(is_usable(F.col(vector_col))).select(F.col(vector_col).alias("vector"))
    count, width = usable.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    dtype = _number_type(usable, "vector")
    fitted = Whitening(count, np.zeros(width, dtype), np.zeros((0, width)), np.zeros(0), 0.0)
    if count == 0 or width == 0:
        return fitted

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((to_matrix(batch["vector"], width, dtype).sum(axis=0) for batch in batches), np.zeros(width, dtype))
        yield pa.record_batch({"sums": pa.array([total])})

    total_type = "long" if dtype is np.int64 else "double"
    fitted.sums = _added_up(usable.mapInArrow(sums, f"sums array<{total_type}>"))

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor = np.zeros((0, width))
        for batch in batches:
            factor = _triangular(np.vstack([factor, fitted.centred(to_matrix(batch["vector"], width, dtype))]))
        if len(factor):
            yield pa.record_batch({"factor": pa.array([factor.tobytes()], pa.binary())})

    factors = usable.mapInArrow(reduced, "factor binary").rdd.map(lambda row: np.frombuffer(row.factor).reshape(-1, width))
    factor = factors.treeReduce(lambda a, b: _triangular(np.vstack([a, b])), depth=3)

    square = np.zeros((width, width))
    square[: len(factor)] = factor
    diagonal, upper, right = bidiagonalise(square)
    squares = squared_singular_values(diagonal, upper)
    varied = np.count_nonzero(squares > (width * EPS) ** 2 * squares[0])
    kept = squares[: min(varied, most or width)]
    if len(kept):
        fitted.components = (right @ right_vectors(diagonal, upper, kept)).T
    fitted.variances = kept / count
    fitted.total_variance = float((factor**2).sum() / count)
    return fitted


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "vector", as_col: str = "whitened") -> DataFrame:
    """The usable rows of ``vectors``, all columns kept, with the whitened vector as ``as_col``.

    A column of that name is replaced. Rows that ``learn_whitening`` passes over are left out.
    """
    width, dtype = model.components.shape[1], _number_type(vectors, vector_col)
    kept = vectors.where(is_usable(F.col(vector_col))).drop(as_col)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.apply(to_matrix(batch[vector_col], width, dtype))
            ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield batch.append_column(as_col, pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel())))

    return kept.mapInArrow(project, T.StructType([*kept.schema.fields, T.StructField(as_col, T.ArrayType(T.DoubleType()))]))


def identity_error(whitened: DataFrame, count: int, column: str = "whitened") -> float:
    """The largest difference between the covariance of whitened vectors and the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                rows = to_matrix(batch[column], len(batch[column][0]), np.float64)
                total = rows.T @ rows + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch({"products": pa.array([total.ravel()])})

    total = _added_up(whitened.select(column).mapInArrow(products, "products array<double>"))
    size = int(np.sqrt(len(total)))
    return float(np.abs(total.reshape(size, size) / max(count, 1) - np.eye(size)).max(initial=0.0))


def squared_deviation(vector: Column, model: Whitening) -> Column:
    """Squared distance from the mean times the squared number of vectors, exact for whole numbers.

    Null where it exceeds a long.
    """
    sums = F.array(*[F.lit(int(total)) for total in model.sums])
    full = F.transform(sums, lambda total, i: F.try_subtract(F.try_multiply(F.lit(model.count), F.coalesce(F.get(vector, i), F.lit(0))), total))
    return F.aggregate(full, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
