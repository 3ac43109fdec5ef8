"""Whitening of embeddings: leading principal components, scaled to unit variance.

Two passes over the vectors add up their sums and their centred products, per task and
then over all tasks; only the covariance of the dimensions reaches the driver, whose
size is the square of a vector's length and does not grow with the rows. Its leading
eigenvectors are found there and sent to every task for the projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Grid of the exact sums: entries are counted in steps of 1 / SCALE above -OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Entries beyond this many steps count as this many, so that exact sums fit 64 bits.
FARTHEST = 2**30
#: Components with less than this share of the largest variance have none to scale.
FLAT = 1e-12


def usable(vector: str) -> Column:
    """True for vectors without null or non-finite entries."""
    bad = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & ~bad, F.lit(False))


def on_grid(vector: str) -> Column:
    """A vector's entries as whole steps of the grid."""
    step = lambda c: F.floor(F.least(F.greatest(c.cast("double") * SCALE, F.lit(-float(FARTHEST))), F.lit(float(FARTHEST))))
    return F.transform(vector, lambda c: step(c) + OFFSET)


# --- eigenvectors of a symmetric matrix ---------------------------------------------------

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction: diagonal, off-diagonal and Q with ``matrix = Q T Q'``."""
    a, n = np.array(matrix, float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        a[k + 1:, :] -= 2 * np.outer(v, v @ a[k + 1:, :])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def _smaller(diagonal: np.ndarray, squares: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues lie below each shift."""
    tiny = np.finfo(float).tiny * 1e16
    count, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for i, d in enumerate(diagonal):
        pivot = d - shifts - (squares[i - 1] / pivot if i else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigen(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Bisection halves every eigenvalue's interval until no double lies inside. Inverse
    iteration then finds the vectors of the tridiagonal matrix; within a cluster of close
    eigenvalues each is made orthogonal to those before it.
    """
    n = len(matrix)
    diagonal, off, q = tridiagonal(matrix)
    beside = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    size = np.max(np.abs(diagonal) + beside)
    if size == 0:
        return np.zeros(k), np.eye(n)[:, :k]
    ranks = np.arange(n - 1, n - 1 - k, -1)
    low, high = np.full(k, -size * 1.001), np.full(k, size * 1.001)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= np.finfo(float).eps * size * 1e-3)):
            break
        above = _smaller(diagonal, off * off, middle) > ranks
        high, low = np.where(above, middle, high), np.where(above, low, middle)
    values, vectors = middle, np.zeros((n, k))
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    random, cluster = np.random.default_rng(1), 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > 1e-3 * size:
            cluster = j
        shifted = whole - (value + (j - cluster + 1) * 2 * np.finfo(float).eps * size) * np.eye(n)
        near, v = vectors[:, cluster:j], random.standard_normal(n)
        for _ in range(6):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v -= near @ (near.T @ v)
        vectors[:, j] = v / np.linalg.norm(v)
    return values, q @ vectors


# --- distributed sums ---------------------------------------------------------------------

def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix; a shorter vector ends in zeros on the grid."""
    bounds, flat = column.offsets.to_numpy(), column.values.to_numpy()
    if np.all(np.diff(bounds) == width):
        return flat[bounds[0]:bounds[-1]].reshape(-1, width)
    out = np.full((len(column), width), OFFSET, np.int64)
    for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        out[row, :b - a] = flat[a:b]
    return out


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``part`` of every batch, added up within each task and then over all tasks."""
    numbers = pa.int64() if kind == "bigint" else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            own = part(_matrix(batch.column(0), width))
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel(), numbers)], names=["i", "v"])

    rows = vectors.select("x").mapInArrow(add, f"i bigint, v {kind}").groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()
    return np.array([r["v"] for r in rows])


@dataclass(frozen=True)
class Whitening:
    """A fitted model; ``directions`` has one column per component, scaled to unit variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    return (n * x - sums) / n


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Fit on all rows of ``vectors`` (column ``x``: whole grid steps); None without any row.

    ``identity_error`` is measured on the whitened vectors in a third pass. Components
    without variance are left out, so constant or too few vectors give fewer components.
    """
    n, width = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    if not n or not width:
        return None
    sums = _summed(vectors, width, lambda x: x.sum(axis=0), "bigint")

    def products(x: np.ndarray) -> np.ndarray:
        c = _centred(x, n, sums)
        return c.T @ c

    covariance = _summed(vectors, width, products, "double").reshape(width, width) / n
    values, found = leading_eigen((covariance + covariance.T) / 2, min(components, width))
    varied = values > max(FLAT * values[0], 0)
    directions = found[:, varied] / np.sqrt(values[varied])
    k = directions.shape[1]

    def whitened(x: np.ndarray) -> np.ndarray:
        w = _centred(x, n, sums) @ directions
        return w.T @ w

    error = np.abs(_summed(vectors, width, whitened, "double").reshape(k, k) / n - np.eye(k)).max() if k else 0.0
    return Whitening(n, sums, directions, values[varied] / np.trace(covariance) if k else values[varied], float(error))


def whiten(rows: DataFrame, vector: str, components: int = 32) -> tuple[DataFrame, Whitening | None]:
    """Whiten all vectors; rows whose vector is null or has null or non-finite entries are left out.

    Returns ``row`` (the given columns, whatever their names), ``deviation`` (the exact sum
    of squares of n * x - S over the grid steps x with sums S; null where 64 bits can't hold
    it) and ``whitened``, an array with one number per component. Repeated rows all count.
    """
    good = rows.select(F.struct("*").alias("row"), F.col(vector).alias("_vector")).where(usable("_vector"))
    vectors = good.select("row", on_grid("_vector").alias("x"))
    model = fit(vectors, components)
    if model is None:
        return vectors.select("row", F.lit(0).cast("bigint").alias("deviation"), F.expr("cast(array() as array<double>)").alias("whitened")), None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1), len(model.sums))
            away = model.n * x - model.sums
            fits = np.square(away.astype(float)).sum(axis=1) < 2.0**62
            deviation = pa.array(np.square(away).sum(axis=1), pa.int64(), mask=~fits)
            w = away / model.n @ model.directions
            bounds = pa.array(np.arange(len(w) + 1, dtype=np.int32) * w.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), deviation, pa.ListArray.from_arrays(bounds, pa.array(w.ravel()))],
                                             names=["row", "deviation", "whitened"])

    return vectors.mapInArrow(project, vectors.select("row").schema
                              .add("deviation", T.LongType()).add("whitened", T.ArrayType(T.DoubleType()))), model
