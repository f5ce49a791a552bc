"""Whitening of embeddings: uncorrelated components of variance one.

Spark sums the covariance up, one partial matrix for each partition.  Its eigenvectors are
first found in single precision and then refined by matrix products in extended precision
(Ogita and Aishima, "Iterative refinement for symmetric eigenvalue decomposition", 2018 and
2019).  Each step about doubles the correct digits.  Directions of nearly equal variance
can't be told apart that way; each such cluster is solved again by itself, with its mean
eigenvalue taken off, so that single precision is enough to separate it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

EXTENDED = np.longdouble
STEPS = 12
# Eigenvalues this close, relative to the largest, are solved as one cluster.
CLOSE = 1e-5


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening; ``projection`` has one column for each component."""

    n: int
    sums: tuple
    variances: np.ndarray
    total_variance: float
    projection: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors`` less their mean; the whole part goes first, so that large offsets cost no digits."""
        whole = [round(s / self.n) for s in self.sums]
        rest = np.array([float((s - w * self.n) / self.n) for s, w in zip(self.sums, whole)])
        return (vectors - np.array(whole, vectors.dtype)) - rest


def refine(matrix: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, as columns, in extended precision."""
    rough, vectors = np.linalg.eigh(matrix.astype(np.float32))
    vectors = vectors.astype(EXTENDED)
    size, least = float(abs(rough).max()), np.finfo(EXTENDED).eps * len(matrix)
    number = np.concatenate(([0], np.cumsum(np.diff(rough) > CLOSE * size)))
    near = number == number[:, None]
    for _ in range(STEPS):
        lack = np.eye(len(matrix), dtype=EXTENDED) - vectors.T @ vectors
        seen = vectors.T @ matrix @ vectors
        values = np.diag(seen) / (1 - np.diag(lack))
        change = np.where(near, lack / 2, (seen + values * lack) / np.where(near, 1, values - values[:, None]))
        vectors = vectors + vectors @ change
        if abs(change).max() <= least:
            break
    for cluster in np.split(np.arange(len(matrix)), np.flatnonzero(np.diff(number)) + 1):
        own = vectors[:, cluster]
        inner = own.T @ (matrix @ own - own * values[cluster].mean())
        scale = abs(inner).max()
        # Below the least the eigenvalues are equal, and any directions will do.
        if len(cluster) > 1 and least * size < scale < size / 4:
            vectors[:, cluster] = own @ refine((inner + inner.T) / (2 * scale))
    return vectors


def eigen(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, largest first, and their unit eigenvectors as columns."""
    scale = abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    exact = matrix.astype(EXTENDED) / scale
    vectors = refine(exact)
    values = ((exact @ vectors) * vectors).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), vectors[:, order].astype(float)


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _partial_products(batches: Iterator[pa.RecordBatch], width: int, change) -> Iterator[pa.RecordBatch]:
    """Sums of the changed vectors and of their products, one pair of sums for each partition."""
    sums, products = None, None
    for batch in batches:
        rows = change(_rows(batch.column(0), width))
        sums = rows.sum(axis=0) + (0 if sums is None else sums)
        products = rows.T @ rows + (0 if products is None else products)
    if sums is not None:
        values = np.concatenate((sums, products.ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["cell", "value"])


def _covariance(vectors: DataFrame, n: int, width: int, change, out: int) -> np.ndarray:
    """Covariance of ``change(vectors)``, which has ``out`` columns and a mean close to 0."""
    cells = (vectors.mapInArrow(partial(_partial_products, width=width, change=change), "cell bigint, value double")
             .groupBy("cell").agg(F.sum("value")).collect())
    total = np.zeros(out + out * out)
    for cell, value in cells:
        total[cell] = value
    mean = total[:out] / n
    return total[out:].reshape(out, out) / n - np.outer(mean, mean)


def is_usable(vector: Column) -> Column:
    """True for vectors with entries, none of them null, NaN or infinite."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def _usable(table: DataFrame, vector_col: str) -> DataFrame:
    return table.select(F.col(f"`{vector_col}`").alias("v")).where(is_usable(F.col("v")))


def fit(table: DataFrame, vector_col: str, components: int | None = None) -> Whitening:
    """Learn the whitening of a column of number arrays.

    Null and empty vectors and those with a null, NaN or infinite entry are left out, and so
    are vectors of another length than most (of equally frequent lengths the longest counts).
    Components are numbered by falling variance; those without variance are left out, as they
    can't be scaled to one.  Without vectors the model is empty (``n`` is 0).  The driver holds a square matrix of the vector length.
    """
    usable = _usable(table, vector_col)
    lengths = usable.groupBy(F.size("v").alias("width")).agg(F.count("*").alias("n")).collect()
    if not lengths:
        return Whitening(0, (), np.empty(0), 0.0, np.empty((0, 0)))
    n, width = max((r.n, r.width) for r in lengths)
    usable = usable.where(F.size("v") == width)
    whole = isinstance(usable.schema["v"].dataType.elementType, LongType)
    sums = (usable.select(F.posexplode("v").alias("at", "x")).groupBy("at")
            .agg(F.sum(F.col("x").cast("decimal(38,0)" if whole else "double")).alias("s")).collect())
    sums = tuple(int(r.s) if whole else r.s for r in sorted(sums))
    centre = Whitening(n, sums, np.empty(0), 0.0, np.empty((width, 0)))
    values, vectors = eigen(_covariance(usable, n, width, centre.centred, width))
    total = float(values.sum())
    kept = int((values > total * width * np.finfo(float).eps).sum())
    kept = kept if components is None else min(kept, components)
    return Whitening(n, sums, values[:kept], total, vectors[:, :kept] / np.sqrt(values[:kept]))


def whiten(table: DataFrame, vector_col: str, model: Whitening) -> DataFrame:
    """``table`` with the column ``whitened``: the components of each vector, as doubles.

    It is null for vectors that :func:`fit` leaves out, and for all if the model is
    empty.  An input column named ``whitened`` is replaced.
    """
    kept = [F.col(f"`{c}`") for c in table.columns if c.lower() != "whitened"]
    width = len(model.sums)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            rows = np.zeros((len(column), width), column.type.value_type.to_pandas_dtype())
            known = column.is_valid().to_numpy(zero_copy_only=False)
            rows[known] = _rows(column.drop_null(), width)
            result = model.centred(rows) @ model.projection
            ends = np.arange(len(rows) + 1, dtype=np.int32) * result.shape[1]
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(result.ravel()), mask=pa.array(~known))

    vector = F.col(f"`{vector_col}`")
    usable = F.when(is_usable(vector) & (F.size(vector) == width), vector)
    return table.select(*kept, F.arrow_udf(run, "array<double>")(usable).alias("whitened"))


def identity_error(table: DataFrame, vector_col: str, model: Whitening) -> float:
    """Largest entry, without sign, of the whitened vectors' covariance less the identity matrix."""
    width, out = model.projection.shape
    usable = _usable(table, vector_col).where(F.size("v") == width)
    measured = _covariance(usable, model.n, width, lambda rows: model.centred(rows) @ model.projection, out)
    return float(abs(measured - np.eye(out)).max(initial=0))
