"""Whiten embeddings: centred vectors along the main axes of a corpus, each axis with variance one.

Vectors are taken in fixed point, so equal ones are found exactly and their sums don't depend on
how Spark divides the table. Copies would pull the axes towards whatever is repeated, so the fit
uses each distinct vector once. Spark adds up the scatter of the centred vectors, a matrix as
large as the vectors are wide, however many there are. Its pivoted Cholesky factor G is then
turned by one-sided Jacobi rotations until its columns are orthogonal. Scatter is G times G
transposed, so the columns' squared norms are its eigenvalues and their directions its
eigenvectors, without forming a less exact product again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsriver.session import checkpoint_root, ship_package

EPSILON = float(np.finfo(np.float64).eps)
SWEEPS = 60


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """G with G @ G.T = ``matrix``, in as many columns as the matrix has rank."""
    rest, columns = np.array(matrix, np.float64), []
    least = len(rest) * EPSILON * max(rest.diagonal(), default=0.0)
    for _ in range(len(rest)):
        pivot = int(np.argmax(rest.diagonal()))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot] = rest[:, pivot] = 0.0  # exactly what is left of this row
        columns.append(column)
    return np.stack(columns, 1) if columns else np.zeros((len(rest), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, the longest first.

    Columns are turned in pairs. Disjoint pairs are turned at once, and a tournament schedule lets
    every two columns meet once in a sweep.
    """
    odd = factor.shape[1] % 2
    turned = np.hstack([factor, np.zeros((len(factor), odd))])
    order, half = np.arange(turned.shape[1]), turned.shape[1] // 2
    for _ in range(SWEEPS):
        settled = True
        for _ in range(len(order) - 1):
            left, right = order[:half], order[half:][::-1]
            a, b = turned[:, left], turned[:, right]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            tilted = np.abs(ab) > EPSILON * np.sqrt(len(factor) * aa * bb)
            slope = (bb - aa) / (2 * np.where(tilted, ab, 1.0))
            tangent = np.where(tilted, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            turned[:, left], turned[:, right] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            settled &= not tilted.any()
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if settled:
            break
    return turned[:, np.argsort(-(turned * turned).sum(0), kind="stable")][:, : factor.shape[1]]


def fixed_point(vector: Column, scale: int) -> Column:
    """Whole steps of 1 / ``scale``, rounded down; null if the vector or an entry is null or not finite."""
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(whole, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _added_up(vectors: DataFrame, measure, size: int, kind: str) -> np.ndarray:
    """Sum of ``measure``, ``size`` numbers for a matrix of vectors, over all vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch.column("x")) for batch in batches if len(batch))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "value"])

    rows = vectors.select("x").mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    for row in rows:
        out[row["place"]] = row["value"]
    return out


@dataclass(frozen=True)
class Whitening:
    """A fit: the number of distinct vectors, their sum by dimension, and the main axes with their variance.

    ``identity_error`` is the largest entry by which the whitened vectors' covariance misses the identity.
    """

    scale: int
    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``n`` times the difference from the mean, in whole numbers."""
        return self.n * steps - self.sums

    def project(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) / self.n @ self.axes / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 4, scale: int = 256) -> Whitening:
    """Fit to the distinct vectors of a table, up to ``components`` axes of falling variance.

    Null vectors, those with null or infinite entries, and those of another width than most are left
    out. There are fewer axes if the vectors have fewer dimensions of their own, and none without two distinct vectors.
    """
    ship_package(vectors.sparkSession, "llm")
    checkpoint_root(vectors.sparkSession)
    distinct = vectors.select(fixed_point(F.col(vector), scale).alias("x")).filter("size(x) > 0").distinct().checkpoint()
    widths = distinct.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "width").first()
    if widths is None:
        return Whitening(scale, 0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
    width, n = widths
    distinct = distinct.filter(F.size("x") == width)
    sums = _added_up(distinct, lambda x: _matrix(x, width).sum(0), width, "long")
    upper = np.triu_indices(width)

    def scatter(x: pa.Array) -> np.ndarray:
        centred = (n * _matrix(x, width) - sums) / n
        return (centred.T @ centred)[upper]

    matrix = np.zeros((width, width))
    matrix[upper] = _added_up(distinct, scatter, len(upper[0]), "double")
    matrix = matrix + np.triu(matrix, 1).T
    turned = orthogonal_columns(pivoted_cholesky(matrix))[:, :components]
    norms = np.sqrt((turned * turned).sum(0))
    fit = Whitening(scale, n, sums, turned / norms, norms**2 / n, float(matrix.trace()) / n)
    return Whitening(scale, n, sums, fit.axes, fit.variances, fit.total_variance, _identity_error(distinct, fit))


def _identity_error(distinct: DataFrame, fit: Whitening) -> float:
    kept = range(len(fit.variances))
    if not kept:
        return 0.0
    rows = whiten(distinct.select("x"), fit, key=None, vector="x", steps=True)
    pairs = [(a, b) for a in kept for b in kept if a <= b]
    found = rows.agg(*[F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]) for a, b in pairs]).first()
    return max(abs(value - (a == b)) for value, (a, b) in zip(found, pairs))


def whiten(vectors: DataFrame, fit: Whitening, key: str | None = "vec_id", vector: str = "embedding", steps: bool = False) -> DataFrame:
    """(key, deviation, whitened) for every vector that a fit could take; others are left out.

    ``whitened`` has the place along each axis. ``deviation`` is the squared distance from the
    mean in units of 1 / (n * scale), exact. Keys may be null or repeated. ``steps`` tells that
    the vectors are in fixed point already.
    """
    ship_package(vectors.sparkSession, "llm")
    width = len(fit.sums)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), width)
            centred = fit.centred(x)
            if width * float(np.abs(centred).max(initial=0)) ** 2 < 2**62:
                deviation = pa.array((centred * centred).sum(1)).cast(pa.decimal128(38))
            else:
                deviation = pa.array([Decimal(sum(c * c for c in row)) for row in centred.tolist()], pa.decimal128(38))
            spots = fit.project(x)
            offsets = np.arange(len(x) + 1, dtype=np.int32) * spots.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column("key"), deviation, pa.ListArray.from_arrays(offsets, spots.ravel())],
                                             ["key", "deviation", "whitened"])

    name = F.col(key) if key else F.lit(None).cast("long")
    x = F.col(vector) if steps else fixed_point(F.col(vector), fit.scale)
    rows = vectors.select(name.alias("key"), x.alias("x")).filter((F.size("x") == width) & (F.size("x") > 0))
    kind = rows.schema["key"].dataType.simpleString()
    placed = rows.mapInArrow(place, f"key {kind}, deviation decimal(38,0), whitened array<double>")
    return placed.withColumnRenamed("key", key) if key else placed
