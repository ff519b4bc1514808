"""Whitening of vectors along their principal components, found by contour integration.

Tasks sum the covariance of their own rows; only its ``d x d`` numbers reach the driver, whatever the table holds. There the
spectrum is cut into intervals at wide gaps. For each interval, solves with the covariance shifted by points on a circle
around it, weighted by a quadrature rule, project a random block onto the interval's eigenvectors, and a
Rayleigh-Ritz step separates them. Inertia counts say how many there must be, so that none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

NODES = 8  # quadrature points on the upper half of each circle
MOST = 12  # eigenvalues of an interval, unless more cannot be told apart
CLEAR = 0.1  # a gap this wide beside its interval is wide enough
ROUNDS = 40


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: ``count`` vectors, their ``sums`` per dimension, and the components in falling order."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total: float

    @property
    def explained(self) -> np.ndarray:
        """The share of the total variance along each component."""
        return self.values / self.total if len(self.values) else self.values


def is_usable(vector: str | Column) -> Column:
    """Whether a vector is neither null nor empty, and all its entries are finite numbers."""
    column = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(column, lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf")))
    return F.coalesce((F.size(column) > 0) & ~bad, F.lit(False))


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _partial_products(size: int, centre: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each task's products of centred entries, a row per dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = _rows(batch.column(0), size) - centre
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], names=["dimension", "products"])

    return run


def _add_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for dimension, products in zip(batch.column(0).to_pylist(), batch.column(1)):
            totals[dimension] = totals.get(dimension, 0) + products.values.to_numpy()
    yield pa.RecordBatch.from_arrays([pa.array(totals, pa.int32()), pa.array(list(totals.values()), pa.list_(pa.float64()))], names=["dimension", "products"])


def covariance(vectors: DataFrame, column: str, count: int, sums: np.ndarray) -> np.ndarray:
    """The covariance (divisor ``count``) of usable vectors with known sums, centred before multiplying."""
    size, schema = len(sums), "dimension int, products array<double>"
    parts = vectors.select(column).mapInArrow(_partial_products(size, sums / count), schema)
    rows = parts.repartition("dimension").mapInArrow(_add_products, schema).collect()
    return np.array([row.products for row in sorted(rows)]) / count


def column_sums(vectors: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """The number of vectors and their sum per dimension, exact for integer entries."""
    parts = vectors.select(F.posexplode(column).alias("dimension", "entry")).groupBy("dimension").agg(F.sum("entry").alias("total"), F.count("entry").alias("count"))
    rows = sorted(parts.collect())
    return (rows[0]["count"] if rows else 0), np.array([row.total for row in rows])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length:
            mirror /= length
            a[k + 1 :] -= 2 * np.outer(mirror, mirror @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(form: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted matrix (its inertia)."""
    diagonal, off = form
    tiny = np.finfo(float).eps * max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    above, pivot = np.zeros(len(shifts), int), np.ones(len(shifts))
    for entry, beside in zip(diagonal, np.concatenate([[0.0], off])):
        pivot = entry - shifts - beside**2 / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def locate(form: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Every eigenvalue in falling order, to about 1e-9 of the largest, by bisection on inertia counts."""
    diagonal, off = form
    beside = np.abs(np.concatenate([[0.0], off])) + np.abs(np.concatenate([off, [0.0]]))
    low, high = np.full(len(diagonal), (diagonal - beside).min()), np.full(len(diagonal), (diagonal + beside).max())
    ranks = np.arange(len(diagonal))
    for _ in range(32):
        middle = (low + high) / 2
        more = count_above(form, middle) > ranks
        low, high = np.where(more, middle, low), np.where(more, high, middle)
    return (low + high) / 2


def _cuts(values: np.ndarray, count: int) -> Iterator[tuple[float, float]]:
    """Intervals that together hold the first ``count`` eigenvalues, as lower and upper bounds.

    Each is as large as possible, up to ``MOST`` values, while the gap around it stays wide beside its own width.
    """
    gaps = np.concatenate([[np.inf], values[:-1] - values[1:], [np.inf]])  # in front of each rank
    start = 0
    while start < count:
        best, end = 0.0, start
        for after in range(start + 1, len(values) + 1):
            width, margin = values[start] - values[after - 1], min(gaps[start], gaps[after]) / 2
            share = 1.0 if margin == np.inf else margin and margin / (margin + width)
            if share > min(best, CLEAR) and (after - start <= MOST or best < 1e-6):
                best, end = share, after
        margin = min(gaps[start], gaps[end], 2 * abs(values[0])) / 2
        yield values[end - 1] - margin, values[start] + margin
        start = end


def _interval_pairs(matrix: np.ndarray, low: float, high: float, expected: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``expected`` eigenpairs between ``low`` and ``high``."""
    size = len(matrix)
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (points + 1))
    centre, radius, scale = (low + high) / 2, (high - low) / 2, np.abs(matrix).sum(axis=1).max()
    block = np.random.default_rng(11).standard_normal((size, min(size, 2 * expected + 4)))
    best, worst_before = None, np.inf
    for _ in range(ROUNDS):
        projected = sum(
            w / 2 * np.real(radius * t * np.linalg.solve((centre + radius * t) * np.eye(size) - matrix, block)) for t, w in zip(turns, weights)
        )
        basis = np.linalg.qr(projected)[0]
        ritz, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ inner
        inside = (ritz > low) & (ritz < high)
        if inside.sum() == expected:
            pairs = ritz[inside][::-1], block[:, inside][:, ::-1]
            worst = np.abs(matrix @ pairs[1] - pairs[1] * pairs[0]).max() / scale
            if worst >= worst_before / 2 and worst_before < 1e-12:  # rounding is all that is left
                return best
            if worst < worst_before:
                best, worst_before = pairs, worst
    if worst_before > 1e-10:
        raise ArithmeticError(f"{expected} eigenvalues between {low} and {high} were not separated")
    return best


def principal_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance in falling order, and their unit eigenvectors as columns.

    Directions without variance are left out, so there can be fewer.
    """
    form = tridiagonal(matrix)
    places = locate(form)
    rank = int((places > 1e-8 * max(places[0], 0)).sum()) if places[0] > 0 else 0
    count = min(count, rank)
    found = []
    for low, high in _cuts(places, count):
        expected = int(-np.diff(count_above(form, np.array([low, high])))[0])
        found.append(_interval_pairs(matrix, low, high, expected))
    if not found:
        return np.zeros(0), np.zeros((len(matrix), 0))
    return np.concatenate([values for values, _ in found])[:count], np.concatenate([vectors for _, vectors in found], axis=1)[:, :count]


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening:
    """Fit on every row of ``vectors``, whose ``column`` holds usable vectors of one length (``is_usable``).

    Without rows, or where all vectors are equal, there are no components.
    """
    count, sums = column_sums(vectors, column)
    if not count:
        return Whitening(0, sums, np.zeros(0), np.zeros((0, 0)), 0.0)
    matrix = covariance(vectors, column, count, sums)
    return Whitening(count, sums, *principal_components(matrix, components), float(np.trace(matrix)))


def whiten(vectors: DataFrame, column: str, fitted: Whitening, into: str = "whitened") -> DataFrame:
    """``vectors`` with a further column: each vector's position along the components, with variance 1 over the fitted rows."""
    position = vectors.columns.index(column)
    centre = fitted.sums / max(fitted.count, 1)
    scaled = fitted.vectors / np.sqrt(fitted.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if scaled.size:
                flat = (_rows(batch.column(position), len(centre)) - centre) @ scaled
                ends = np.arange(len(batch) + 1, dtype=np.int32) * scaled.shape[1]
                result = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))
            else:
                result = pa.array([[]] * len(batch), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, result], names=[*batch.schema.names, into])

    return vectors.mapInArrow(run, StructType([*vectors.schema.fields, StructField(into, ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """The largest absolute entry of the covariance of whitened vectors minus the identity; 0 without components."""
    count, sums = column_sums(whitened, column)
    return float(np.abs(covariance(whitened, column, count, sums) - np.eye(len(sums))).max()) if len(sums) else 0.0
