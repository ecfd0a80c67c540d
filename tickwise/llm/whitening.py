"""Whitening of vectors by shifted Cholesky QR.

Tasks multiply their centred rows into small Gram matrices, whose sum is
factored on the driver. Each pass solves the rows against the factors found so
far, which brings them closer to orthonormal: the first factors are shifted, so
that they exist for any table, and a last one takes up what remains. Their
product R has the singular values and right vectors of the centred table, so
its small SVD gives the principal components without squaring their condition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of a Gram matrix's trace that is added to its diagonal before it is factored.
SHIFT = 1e-13
SHIFTED_PASSES = 2
# Largest entry taken: in fixed point it and its sums stay whole numbers.
MOST = float(1 << 40)


def fixed_point(vectors: DataFrame, scale: int, offset: int) -> DataFrame:
    """``vec_id`` and ``x``, the whole numbers ``floor(scale * entry) + offset`` of each usable vector.

    Whole numbers make sums exact in any order. Vectors that are null, empty
    or hold null, non-finite or huge entries (2**40 and over) take no part.
    Where lengths differ, the most frequent one is kept, the longer of equals.
    """
    parts = F.col("embedding")
    usable = (F.size(parts) > 0) & F.forall(parts, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < MOST))
    rows = vectors.where(F.coalesce(usable, F.lit(False)))
    lengths = rows.groupBy(F.size(parts).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    return rows.where(F.size(parts) == (lengths.dims if lengths else 0)).select(
        "vec_id", F.transform(parts, lambda c: F.floor(c.cast("double") * scale) + F.lit(offset).cast("long")).alias("x")
    )


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _sums(rows: DataFrame) -> tuple[int, list[int]]:
    """Number of rows and the exact sum of every dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                # Halves of the numbers, so that no sum overflows.
                high, low = (x >> 24).sum(axis=0), (x & 0xFFFFFF).sum(axis=0)
                yield pa.RecordBatch.from_pydict({"i": np.arange(x.shape[1]), "n": np.full(x.shape[1], len(x)), "high": high, "low": low})

    parts = rows.select("x").mapInArrow(add, "i bigint, n bigint, high bigint, low bigint")
    whole = parts.groupBy("i").agg(F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")]).orderBy("i").collect()
    return (whole[0].n if whole else 0), [(int(r.high) << 24) + int(r.low) for r in whole]


def _gram(rows: DataFrame, transformed: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all rows of the outer product of ``transformed(row)`` with itself; each task adds up its own rows first."""
    packed = "gram binary"

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                y = transformed(_matrix(batch))
                total += y.T @ y
        yield pa.RecordBatch.from_pydict({"gram": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(g) for batch in batches for g in batch.column("gram").to_pylist()), np.zeros(width * width))
        yield pa.RecordBatch.from_pydict({"gram": [total.tobytes()]})

    # Tasks' matrices are added in as many tasks as the root of their number, so neither those nor the driver get many.
    tasks = rows.rdd.getNumPartitions()
    added = rows.select("x").mapInArrow(multiply, packed).repartition(max(1, math.isqrt(tasks))).mapInArrow(add, packed)
    return sum((np.frombuffer(r.gram) for r in added.collect()), np.zeros(width * width)).reshape(width, width)


@dataclass(frozen=True)
class Whitening:
    """Row count, exact sums, and per component its direction, variance and share of all variance."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @property
    def means(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Rows of ``x`` centred, projected on the components and scaled to unit variance."""
        return (x - self.means) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Exact squared distance of each row from the mean, times n squared; null if it takes more than 63 bits."""
        wrapped = np.array([((s + (1 << 63)) % (1 << 64)) - (1 << 63) for s in self.sums], np.int64)
        # Integer arithmetic wraps around, so a result that fits is right whatever its steps were.
        exact = ((x * np.int64(self.n) - wrapped) ** 2).sum(axis=1)
        about = ((x - self.means) ** 2).sum(axis=1) * float(self.n) ** 2
        return pa.array(exact, mask=about > 2.0**63 * (1 - 1e-9))


def fit_whitening(rows: DataFrame, components: int | None = None) -> Whitening | None:
    """Principal components of ``rows`` (see ``fixed_point``), from the largest variance down; None for an empty table.

    Directions without variance cannot be scaled to one and are left out, so
    repeated rows or constant dimensions give fewer components.
    """
    n, sums = _sums(rows)
    if not n:
        return None
    width = len(sums)
    means = np.array([s / n for s in sums])
    r = np.eye(width)
    for _ in range(SHIFTED_PASSES):
        gram = _gram(rows, lambda x, r=r: np.linalg.solve(r.T, (x - means).T).T, width)
        shift = SHIFT * np.trace(gram) or 1.0
        r = np.linalg.cholesky(gram + shift * np.eye(width)).T @ r
    gram = _gram(rows, lambda x: np.linalg.solve(r.T, (x - means).T).T, width)
    # Close to the identity, but singular where the table is, so its root is taken by eigenvalues.
    values, vectors = np.linalg.eigh(gram)
    root = np.sqrt(np.maximum(values, 0))[:, None] * vectors.T
    _, spread, right = np.linalg.svd(root @ r)
    kept = spread > spread[0] * width * 1e-12 if spread[0] > 0 else np.zeros(width, bool)
    variances = spread**2 / n
    chosen = np.flatnonzero(kept)[:components]
    return Whitening(n, sums, right[chosen].T, variances[chosen], variances[chosen] / max(variances.sum(), 1e-300))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``rows`` and the identity."""
    width = len(model.variances)
    return float(np.abs(_gram(rows, model.whiten, width) / model.n - np.eye(width)).max()) if width else 0.0


def whitened(rows: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` (see ``Whitening.deviations``) and ``whitened``, one number per component, of every row."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                made = pa.array(model.whiten(x).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), model.deviations(x), made], ["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(apply, "vec_id bigint, deviation bigint, whitened array<double>")
