"""Whitening of embedding vectors: their leading directions, scaled to unit variance.

Vectors become fixed-point numbers, so that counts and sums are exact however
the rows are dealt out.  The covariance over the distinct vectors is summed by
the tasks that hold them; only this matrix, whose size follows from the vectors'
dimension and not from their number, reaches the driver.  There it is reduced to
tridiagonal form by Householder reflections, its largest eigenvalues are found by
bisection on Sturm counts, and their vectors by inverse iteration.  A last pass
projects every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.store import keep
from tidemill.tables import read_table

COMPONENTS = 4
#: Steps of the fixed-point numbers in one unit of an embedding.
SCALE = 256
#: Rows that are multiplied at once.
ROWS = 8192
#: Eigenvalues closer than this share of the matrix norm form a cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3


# ---------------------------------------------------------------- symmetric eigenproblem

def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal ``q`` with ``matrix = q @ tridiagonal @ q.T``."""
    a = np.array(matrix, dtype=np.float64)
    size = len(a)
    q = np.eye(size)
    for k in range(size - 2):
        mirror = a[k + 1 :, k].copy()
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror[0] += np.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def count_above(diagonal: np.ndarray, off: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a tridiagonal matrix exceed a bound: the positive terms of its Sturm sequence."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    above, term = 0, 1.0
    squares = [0.0, *(off * off).tolist()]
    for d, s in zip(diagonal.tolist(), squares):
        term = d - bound - s / term
        if abs(term) < tiny:
            term = -tiny
        above += term > 0
    return above


def leading_pairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns."""
    size = len(matrix)
    count = min(count, size)
    if not matrix.any():
        return np.zeros(count), np.eye(size, count)
    diagonal, off, q = tridiagonalise(matrix)
    reach = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    norm = max(float(np.max(np.abs(diagonal) + reach)), np.finfo(float).tiny)
    values, vectors = np.zeros(count), np.zeros((size, count))
    tridiagonal = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    rng = np.random.default_rng(5)
    for i in range(count):
        low, high = float(np.min(diagonal - reach)) - 1e-12 * norm, values[i - 1] if i else float(np.max(diagonal + reach)) + 1e-12 * norm
        while (middle := (low + high) / 2) not in (low, high):
            if count_above(diagonal, off, middle) > i:
                low = middle
            else:
                high = middle
        values[i] = high
        # a shift beside the eigenvalue keeps the system solvable
        shifted = tridiagonal - (high + 4 * np.finfo(float).eps * norm * (1 + i)) * np.eye(size)
        near = [j for j in range(i) if values[j] - high <= CLUSTER * norm]
        x = rng.standard_normal(size)
        for _ in range(6):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):
                x -= vectors[:, near] @ (vectors[:, near].T @ x)
        vectors[:, i] = x / np.linalg.norm(x)
    return values, q @ vectors


# ---------------------------------------------------------------- statistics over all rows

@dataclass
class Fit:
    """What the distinct vectors have in common: their number, exact sums, and the scaled components as columns."""

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: list[float]
    identity_error: float = 0.0

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sum`` in wrapping 64-bit numbers, which is exact wherever the true value fits."""
        wrapped = np.array([s % 2**64 for s in self.sums], dtype=np.uint64).view(np.int64)
        return x * np.array(self.n % 2**64, dtype=np.uint64).view(np.int64) - wrapped

    def centred(self, x: np.ndarray) -> np.ndarray:
        rough = x.astype(np.float64) - np.array([s / self.n for s in self.sums])
        return np.where(np.abs(rough) * self.n < 2.0**62, self.deviations(x) / self.n, rough)


def _matrices(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS):
            part = batch.slice(first, ROWS)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _sums(x: DataFrame, dimension: int) -> tuple[int, list[int]]:
    """Row count and exact sum of each dimension; the halves of the numbers are summed apart, so that nothing overflows."""

    def run(batches):
        n, low, high = 0, np.zeros(dimension, np.int64), np.zeros(dimension, np.int64)
        for _, rows in _matrices(batches, dimension):
            n += len(rows)
            low += (rows & 0xFFFFFFFF).sum(axis=0)
            high += (rows >> 32).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(dimension), pa.int32()), pa.array([n] * dimension), pa.array(low), pa.array(high)], names=["at", "n", "low", "high"])

    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    rows = x.mapInArrow(run, "at int, n long, low long, high long").groupBy("at").agg(F.sum("n").alias("n"), exact("low"), exact("high")).orderBy("at").collect()
    return rows[0].n, [int(r.low) + (int(r.high) << 32) for r in rows]


def _mean_products(x: DataFrame, fit: Fit, dimension: int, width: int, project: bool) -> np.ndarray:
    """Mean product of every two columns of the centred (and projected) vectors; each task adds up its own rows first."""
    i, j = np.triu_indices(width)

    def run(batches):
        total = np.zeros((width, width))
        for _, rows in _matrices(batches, dimension):
            centred = fit.centred(rows)
            centred = centred @ fit.projection if project else centred
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], names=["i", "j", "v"])

    got = x.mapInArrow(run, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toArrow()  # one row for each two dimensions
    out = np.zeros((width, width))
    i, j = got["i"].to_numpy(), got["j"].to_numpy()
    out[i, j] = out[j, i] = got["v"].to_numpy() / fit.n
    return out


def fit_whitening(x: DataFrame, dimension: int, components: int = COMPONENTS) -> Fit:
    """Learn from the distinct vectors in column ``x``.

    There are fewer components where the vectors vary in fewer directions, and none where they are all equal.
    """
    n, sums = _sums(x, dimension)
    fit = Fit(n, sums, np.zeros((dimension, 0)), [])
    covariance = _mean_products(x, fit, dimension, dimension, False)
    values, vectors = leading_pairs(covariance, components)
    trace = float(np.trace(covariance))
    some = values > max(trace, 0) * dimension * np.finfo(float).eps
    fit.projection = vectors[:, some] / np.sqrt(values[some])
    fit.explained = (values[some] / trace).tolist() if trace else []
    if some.any():
        fit.identity_error = float(np.abs(_mean_products(x, fit, dimension, int(some.sum()), True) - np.eye(int(some.sum()))).max())
    return fit


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """One row per vector and component: the id, ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    ``n`` counts the distinct vectors that the components were learnt from, ``deviation`` is the exact sum over the
    dimensions of ``(n * x - sum)^2`` in fixed-point numbers (null beyond 64 bits), ``whitened`` the coordinate, ``explained``
    the component's share of the variance, and ``identity_error`` how far the whitened coordinates are from unit covariance.

    Rows are left out if their vector is null or empty, holds null, infinite or not-a-number entries or ones too large
    for the fixed-point numbers, or has another length than most.  Repeated rows and null ids stay, and other
    columns are ignored.  Without usable rows the result is empty.
    """
    vector, spark = F.col(f"`{vector_col}`").cast("array<double>"), rows.sparkSession
    limit = 2.0**63 / scale
    fits = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(limit))
    # a condition of its own, so that only rows that pass are turned into whole numbers
    usable = F.when(F.forall(vector, fits), F.transform(vector, lambda v: F.floor(F.when(fits(v), v) * scale)))
    fixed = rows.select(F.col(f"`{id_col}`").alias("id"), usable.alias("x")).where(F.size("x") > 0)
    names = f"`{id_col}` {rows.select(F.col(f'`{id_col}`')).schema[0].dataType.simpleString()}"
    schema = f"{names}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = fixed.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], schema)
    dimension = lengths[0].length
    fixed = fixed.where(F.size("x") == dimension)
    fit = fit_whitening(keep(fixed.select("x").distinct(), "distinct-vectors"), dimension, components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = fit.projection.shape[1]
        for part, x in _matrices(batches, dimension):
            deviations = fit.deviations(x)
            exact = (deviations * deviations).sum(axis=1)
            rough = ((x.astype(np.float64) * fit.n - np.array(fit.sums, dtype=np.float64)) ** 2).sum(axis=1)
            row = np.repeat(np.arange(len(x)), width)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(pa.array(row)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(x))), pa.array(np.full(len(row), fit.n)),
                    pa.array(exact[row], mask=rough[row] >= 2.0**63), pa.array((fit.centred(x) @ fit.projection).ravel()),
                    pa.array(np.tile(np.array(fit.explained, dtype=np.float64), len(x))), pa.array(np.full(len(row), fit.identity_error)),
                ],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return fixed.mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings of a folder in their four leading whitened components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
