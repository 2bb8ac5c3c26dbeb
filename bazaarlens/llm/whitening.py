"""Whitening of embeddings by their leading principal components.

The components come from a block of directions Q that passes over the data
improve. A pass adds up the centred product XᵀXQ task by task; only matrices of
dimensions times block width reach the driver, and the covariance itself is
never formed. Between two Rayleigh-Ritz steps a Chebyshev polynomial of the
covariance is applied to Q by its recurrence, one pass per degree. It stays
small over the unwanted part of the spectrum and grows fast above it. The
iteration ends when the residuals of all wanted components certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.storage import saved

COMPONENTS = 4
# Passes between two Rayleigh-Ritz steps.
DEGREE = 6
# Largest residual of a component, as a share of the largest eigenvalue.
TOLERANCE = 1e-13
MAX_STEPS = 60


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the fitted vectors, and their leading components by falling eigenvalue."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    directions: np.ndarray  # a column per component
    trace: float
    identity_error: float

    @property
    def scaled(self) -> np.ndarray:
        return self.directions / np.sqrt(self.eigenvalues)


def is_finite(vector: Column) -> Column:
    """True for a vector whose entries are all present and finite."""
    bound = F.lit(float("inf"))
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < bound))
    return F.coalesce(sound, F.lit(False))


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _summed(rows: DataFrame, dimensions: int, width: int, part) -> np.ndarray:
    """Sum over all rows of ``part(matrix)``, a matrix of ``dimensions`` x ``width``."""
    names = [f"c{i}" for i in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions, width))
        for batch in batches:
            total += part(_matrix(batch, dimensions))
        columns = [pa.array(np.arange(dimensions, dtype=np.int32)), *(pa.array(c) for c in total.T.copy())]
        yield pa.RecordBatch.from_arrays(columns, ["dimension", *names])

    parts = rows.mapInArrow(run, ", ".join(["dimension int", *(f"{c} double" for c in names)]))
    total = parts.groupBy("dimension").agg(*(F.sum(c).alias(c) for c in names)).toPandas()
    return total.sort_values("dimension")[names].to_numpy()


def usual_length(vectors: DataFrame, vector: str) -> int:
    """The most frequent length of the vectors, the longest of equals; 0 without any."""
    lengths = vectors.groupBy(F.size(vector).alias("length")).count().where("length > 0")
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first.length if first else 0


def fit_whitening(vectors: DataFrame, vector: str, components: int = COMPONENTS, tolerance: float = TOLERANCE) -> Whitening | None:
    """Components of the covariance (divisor n) of the distinct vectors in column ``vector``.

    The vectors must be finite (``is_finite``). Those of another length than the
    usual one are left out. Copies count once. Components without variance are
    left out too, so there may be fewer than asked for. None without vectors.
    """
    d = usual_length(vectors, vector)
    if not d:
        return None
    rows = saved(vectors.where(F.size(vector) == d).select(F.col(vector).cast("array<double>").alias("x")).distinct(), "distinct-vectors")
    n = rows.count()
    sums = _summed(rows, d, 1, lambda x: x.sum(axis=0)[:, None])[:, 0]
    mean = sums / n

    def covariance_times(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return _summed(rows, d, q.shape[1], part) / n

    trace = float(_summed(rows, d, 1, lambda x: ((x - mean) ** 2).sum(axis=0)[:, None]).sum()) / n
    values, directions = _leading(covariance_times, d, min(components, d), tolerance)
    found = values > d * np.finfo(float).eps * trace
    values, directions = values[found], directions[:, found]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(values))).max()) if len(values) else 0.0
    return Whitening(n, sums, values, directions, trace, error)


def _leading(covariance_times, d: int, wanted: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues and their vectors, by Chebyshev-filtered subspace iteration."""
    width = min(d, 8 * wanted)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((d, width)))[0]
    low = np.inf
    for _ in range(MAX_STEPS):
        vq = covariance_times(q)
        ritz = q.T @ vq
        values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residuals = np.linalg.norm(vq - q * values, axis=0)
        if residuals[:wanted].max() <= tolerance * max(values[0], 0):
            return values[:wanted], q[:, :wanted]
        # The unwanted part reaches from the least eigenvalue, as far as seen, to the block's last one.
        low = min(low, max(0.0, float((values - residuals).min())))
        high = max(float(values[-1]), low)
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-6 * values[0])
        first = scale = half / (values[0] - centre)
        before, now = q, (vq - centre * q) * (first / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, now = now, (covariance_times(now) - centre * now) * (2 * following / half) - before * (scale * following)
            scale = following
        q = np.linalg.qr(now)[0]
    raise ArithmeticError(f"components not certified after {MAX_STEPS} steps: residuals {residuals[:wanted]}")


def whitened(model: Whitening, vector: Column) -> Column:
    """The centred vector on each component, scaled to unit variance; null for vectors of another length."""
    mean, scaled = model.sums / model.n, model.scaled

    @F.pandas_udf("array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in batches:
            fits = [v is not None and len(v) == len(mean) for v in some]
            own = np.array([v for v, fit in zip(some, fits) if fit], float).reshape(-1, len(mean))
            rows = iter((own - mean) @ scaled)
            yield pd.Series([next(rows) if fit else None for fit in fits], dtype=object)

    return project(vector)
