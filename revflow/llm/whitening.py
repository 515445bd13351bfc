"""Whitening of embedding vectors by shifted Cholesky QR.

The centred rows form a tall matrix.  Each pass over them adds up its small
Gram matrix, whose Cholesky factor makes the columns more nearly orthogonal by
triangular solves.  The first factor is shifted, so that it exists even for
dependent dimensions.  The product of the factors is the R of a QR
decomposition, and its singular vectors and values are the principal components
and their spread, with none of the precision that forming a covariance matrix
once would lose.

Spark holds the rows; only matrices of the number of dimensions squared leave a
task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

ROUNDS = 3
# Components whose spread is a smaller part of the largest one are rounding residue of dependent dimensions.
LEAST_SPREAD = 1e-9


@dataclass(frozen=True)
class Whitening:
    """``center`` and ``residue`` add up to the mean; subtracting them one after
    the other keeps digits that a rounded mean would lose."""

    n: int
    sums: np.ndarray          # of each dimension; exact for whole numbers up to 2**53
    center: np.ndarray
    residue: np.ndarray
    components: np.ndarray    # one unit vector a row, by falling variance
    variances: np.ndarray
    total_variance: float     # over all dimensions

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return ((rows - self.center) - self.residue) @ (self.components / np.sqrt(self.variances)[:, None]).T


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has finite entries only, with the vector as doubles.

    Vectors of another length than the most frequent one (the longer one of two
    as frequent) can't be compared with the rest and go too.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.withColumn(vector_col, vector).filter(F.coalesce(finite, F.lit(False)))
    lengths = rows.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head(1)
    return rows.filter(F.size(vector_col) == (lengths[0]["length"] if lengths else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _summed(rows: DataFrame, vector_col: str, statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of a statistic that tasks take of blocks of rows."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = statistic(_matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(flat.size)), pa.array(flat)], ["at", "value"])

    sums = rows.select(vector_col).mapInArrow(partial, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    table = sums.toPandas().sort_values("at")
    return table["value"].to_numpy()


def _solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    solved = np.empty_like(rows)
    for j in range(factor.shape[0]):
        solved[:, j] = (rows[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def _cholesky(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper triangular factor of a Gram matrix with the least shift that lets it exist."""
    d = len(gram)
    least = max(11 * d * (d + 1) * np.finfo(float).eps * np.trace(gram), 1e-100)
    shift = least if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(d)).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def fit_whitening(rows: DataFrame, vector_col: str) -> Whitening | None:
    """Learn the components from the vectors of all rows; None if there are none.

    The vectors must be usable ones, and are read several times: write them out
    first if they are costly to compute.  Dimensions that are constant or follow
    from others add no component.
    """
    first = _summed(rows, vector_col, lambda x: np.append(x.sum(axis=0), len(x)))
    if len(first) < 2:
        return None
    n, sums = int(first[-1]), first[:-1]
    center, residue, d = sums / n, np.zeros(len(sums)), len(sums)
    triangle, factors, total = np.eye(d), [], 0.0
    for turn in range(ROUNDS):

        def gram(x: np.ndarray, factors: tuple[np.ndarray, ...] = tuple(factors), residue: np.ndarray = residue) -> np.ndarray:
            rows = (x - center) - residue
            for factor in factors:
                rows = _solve(rows, factor)
            return np.vstack([rows.T @ rows, rows.sum(axis=0)])

        found = _summed(rows, vector_col, gram).reshape(d + 1, d)
        product = found[:d]
        if turn == 0:  # the rounded mean left a residue in every row
            residue = found[d] / n
            product = product - n * np.outer(residue, residue)
            total = float(np.trace(product)) / n
        factors.append(_cholesky((product + product.T) / 2, shifted=turn == 0))
        triangle = factors[-1] @ triangle
    _, spread, components = np.linalg.svd(triangle)
    real = (spread > LEAST_SPREAD * spread[0]) & (total > 0)
    return Whitening(n, sums, center, residue, components[real], spread[real] ** 2 / n, total)


def whiten(rows: DataFrame, fitted: Whitening, vector_col: str, into: str = "whitened") -> DataFrame:
    """``rows`` with their whitened vector, one number a component, in a column ``into``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = batch.schema.get_field_index(vector_col)
                out = fitted.apply(_matrix(batch.column(at)))
                ends = np.arange(len(out) + 1, dtype=np.int32) * np.int32(out.shape[1])
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, into])

    rows = rows.drop(into)
    schema = StructType([*rows.schema.fields, StructField(into, ArrayType(DoubleType()))])
    return rows.mapInArrow(apply, schema)


def identity_error(rows: DataFrame, fitted: Whitening, vector_col: str) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    k = len(fitted.components)
    if not k:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        w = fitted.apply(x)
        return np.vstack([w.T @ w, w.sum(axis=0)])

    found = _summed(rows, vector_col, moments).reshape(k + 1, k) / fitted.n
    return float(np.abs(found[:k] - np.outer(found[k], found[k]) - np.eye(k)).max())
