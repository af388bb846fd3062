"""Whitened principal components of an embedding column.

1. Vectors are rounded to whole multiples of ``1 / SCALE`` and each distinct one is
   kept once, so copies do not pull the components towards themselves.
2. Tasks add up the rows, then the products of the centred rows. The driver gets
   one vector and one square matrix, whose size depends on the dimensions alone.
3. The leading eigenpairs of that matrix come from a Householder
   tridiagonalisation, bisection on Sturm counts, and inverse iteration, which keeps
   the vectors of close eigenvalues orthogonal.
4. Tasks project every row on the components; only the components are sent to them.
"""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulescan.llm.storage import stored

SCALE = 256

_EPS = np.finfo(float).eps


@dataclass(frozen=True)
class Whitening:
    """Centre and components of ``n`` distinct vectors, in units of ``1 / SCALE``."""

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    variance: float
    identity_error: float

    @property
    def centre(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    @property
    def explained(self) -> list[float]:
        """Share of the total variance that each component holds."""
        return [float(e / self.variance) for e in self.eigenvalues]

    @property
    def factors(self) -> np.ndarray:
        """Matrix that turns centred rows into whitened ones, one column for each component."""
        return self.components / np.sqrt(self.eigenvalues)


def whole_vectors(vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``key`` and ``x`` of rows with a usable vector: its entries in whole units of ``1 / SCALE``, rounded down.

    A vector is dropped if it is null or empty, holds a null, NaN or infinite entry,
    or has another length than most usable vectors. Rows with a null or repeated key stay.
    """
    entries = F.col(column).cast("array<double>")
    odd: Callable[[Column], Column] = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    usable = vectors.where(F.coalesce((F.size(entries) > 0) & ~F.exists(entries, odd), F.lit(False)))
    whole = usable.select(F.col(key), F.transform(entries, lambda c: F.floor(c * SCALE)).alias("x"))
    lengths = whole.groupBy(F.size("x").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    return whole.where(F.size("x") == (most["length"] if most else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _added(fit: DataFrame, term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``term`` (a matrix of doubles) over batches of rows: added in each task, then line by line."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = term(_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": list(range(len(total))), "terms": [list(map(float, line)) for line in total]})

    def add_lines(lines: pa.Table) -> pa.Table:
        total = np.sort(np.array(lines["terms"].to_pylist()), axis=0).sum(axis=0)
        return pa.table({"line": lines["line"][:1], "terms": [total.tolist()]})

    schema = "line long, terms array<double>"
    lines = fit.select("x").mapInArrow(add, schema).groupBy("line").applyInArrow(add_lines, schema).collect()
    return np.array([x["terms"] for x in sorted(lines, key=lambda x: x["line"])])


def _halves(x: np.ndarray) -> np.ndarray:
    """Sums of the high and the low 26 bits of each column; doubles hold both exactly for 2**27 rows a task."""
    low = x & ((1 << 26) - 1)
    return np.stack([((x - low) >> 26).sum(axis=0), low.sum(axis=0)]).astype(float)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and ``q`` with ``q.T @ matrix @ q`` tridiagonal, by Householder reflections."""
    a, q = matrix.astype(float).copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, many: int) -> np.ndarray:
    """The ``many`` largest eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    n = len(diagonal)
    around = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    low = np.full(many, (diagonal - around).min())
    high = np.full(many, (diagonal + around).max())
    tiny = np.finfo(float).tiny / _EPS
    wanted = np.arange(many)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = np.zeros(many, dtype=int)
        pivot = np.ones(many)
        for k in range(n):
            pivot = diagonal[k] - middle - (beside[k - 1] ** 2 / pivot if k else 0)
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            above += pivot > 0
        more = above > wanted
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, one column for each of the falling ``values``, by inverse iteration.

    A vector is made orthogonal to those of eigenvalues close to its own at every step.
    """
    matrix = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    norm = max(np.abs(matrix).sum(axis=1).max(), np.finfo(float).tiny)
    start = np.random.default_rng(7)
    found = np.zeros((len(diagonal), len(values)))
    for k, value in enumerate(values):
        close = found[:, :k][:, np.abs(values[:k] - value) < 1e-3 * norm]
        shifted = matrix - (value + (k + 1) * 4 * _EPS * norm) * np.eye(len(diagonal))
        vector = start.standard_normal(len(diagonal))
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                vector = vector / np.linalg.norm(vector)
                vector -= close @ (close.T @ vector)
        found[:, k] = vector / np.linalg.norm(vector)
    return found


def principal_components(covariance: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and their unit eigenvectors as columns; at most ``many``.

    Components without variance, up to rounding, are left out. The largest entry of each vector is positive.
    """
    diagonal, beside, q = tridiagonal(covariance)
    values = leading_eigenvalues(diagonal, beside, min(many, len(diagonal)))
    values = values[values > len(diagonal) * 16 * _EPS * max(values[0], 0)]
    vectors = q @ eigenvectors(diagonal, beside, values)
    largest = np.abs(vectors).argmax(axis=0)
    return values, vectors * np.sign(vectors[largest, np.arange(len(values))])


def fit_whitening(whole: DataFrame, components: int = 4) -> Whitening | None:
    """Components of the distinct ``x`` of ``whole_vectors``; None without rows."""
    fit = stored(whole.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    if not n:
        return None
    high, low = _added(fit, _halves)
    sums = [(int(h) << 26) + int(rest) for h, rest in zip(high, low)]
    centre = np.array([s / n for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - centre
        return centred.T @ centred

    covariance = _added(fit, products) / n
    values, vectors = principal_components((covariance + covariance.T) / 2, components)
    error = 0.0
    if len(values):
        factors = vectors / np.sqrt(values)

        def whitened_products(x: np.ndarray) -> np.ndarray:
            white = (x - centre) @ factors
            return white.T @ white

        error = float(np.abs(_added(fit, whitened_products) / n - np.eye(len(values))).max())
    return Whitening(n, sums, values, vectors, float(np.trace(covariance)), error)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Exact sum of ``(n * x - sums) ** 2`` over each row, as Python integers."""
    reach = len(sums) * int(np.abs(x).max(initial=0)) * max(int(np.abs(x).max(initial=0)), *map(abs, sums.tolist()))
    if reach >= 1 << 62:
        return ((x.astype(object) * n - sums) ** 2).sum(axis=1)
    squares, products = (x * x).sum(axis=1).astype(object), (x @ sums.astype(np.int64)).astype(object)
    return n * n * squares - 2 * n * products + int((sums**2).sum())


def whiten(whole: DataFrame, model: Whitening) -> DataFrame:
    """One row per row of ``whole_vectors``: its key, ``deviation`` and ``whitened``.

    ``whitened`` holds one coordinate for each component of the model; over the distinct
    vectors these have mean 0, variance 1 and no correlation. ``deviation`` is the
    exact squared distance from the centre, times ``(n * SCALE) ** 2``; null from 10**38 on.
    """
    n, sums, centre, factors = model.n, np.array(model.sums, dtype=object), model.centre, model.factors
    key = whole.columns[0]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch) if batch.num_rows else np.zeros((0, len(sums)), dtype=np.int64)
            white = (x - centre) @ factors
            away = [decimal.Decimal(a) if a < 10**38 else None for a in _deviations(x, n, sums).tolist()]
            offsets = pa.array(np.arange(len(x) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(away, pa.decimal128(38, 0)), pa.ListArray.from_arrays(offsets, pa.array(white.ravel(), pa.float64()))],
                names=[key, "deviation", "whitened"],
            )

    kind = whole.schema[key].dataType.simpleString()
    return whole.select(key, "x").mapInArrow(project, f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>")
