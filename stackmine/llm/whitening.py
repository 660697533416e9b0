"""Whitening of vectors: uncorrelated coordinates of variance one along the leading components.

Vectors hold whole numbers (fixed-point values), so their sums and their distances from the mean
are exact, in any order and on any number of tasks.  Each task centres its vectors before it
multiplies them and sends one matrix.

The covariance's leading eigenvalues are found by slicing the spectrum.  An LDLᵀ factorisation of
the shifted matrix has as many negative pivots as there are eigenvalues below the shift, so counts
at moving shifts isolate each eigenvalue.  Rayleigh quotient iteration then converges to its
vector, and counts on both sides of the result certify its number.  The factorisations work on the
tridiagonal form, where one takes linear time and many shifts run at once.

Rows whose vector is null, empty, holds a null or has not the most common length are left out.
Repeated rows count as often as they occur.  Components without variance are left out too, so
equal vectors, a single one or an empty table give no coordinates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackmine.sources.tables import read_table

EPSILON = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        x = a[i + 1:, i].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        if length := np.linalg.norm(x):
            x /= length
            a[i + 1:] -= 2 * np.outer(x, x @ a[i + 1:])
            a[:, i + 1:] -= 2 * np.outer(a[:, i + 1:] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


class Spectrum:
    """Counts the eigenvalues of a symmetric matrix above any shifts."""

    def __init__(self, matrix: np.ndarray):
        self.diagonal, off = tridiagonal(matrix)
        self.squares = np.append(0.0, off ** 2)
        self.bound = np.linalg.norm(matrix) * (1 + 1e-9)
        self.error = 8 * len(matrix) * EPSILON * self.bound  # of a matrix in floating point
        self.least = max(EPSILON ** 2 * self.bound, np.finfo(float).tiny)

    def above(self, shifts: np.ndarray) -> np.ndarray:
        """The number of positive pivots of the LDLᵀ factorisation for each shift."""
        pivot, count = np.ones(len(shifts)), np.zeros(len(shifts), int)
        for value, square in zip(self.diagonal, self.squares):
            pivot = value - shifts - square / pivot
            pivot = np.where(np.abs(pivot) < self.least, -self.least, pivot)
            count += pivot > 0
        return count


def rayleigh_iteration(matrix: np.ndarray, shift: float, found: np.ndarray, error: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near the shift and its unit vector, at right angles to those found before."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    unit = np.eye(len(matrix))
    for turn in range(40):
        try:
            vector = np.linalg.solve(matrix - shift * unit, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            shift += error / 8
            continue
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        image = matrix @ vector
        value = float(vector @ image)
        if turn > 2:  # the first turns keep the shift, to stay near it
            if np.linalg.norm(image - value * vector) <= error / 8:
                break
            shift = value
    return value, vector


def leading_components(matrix: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``limit`` positive eigenvalues of a covariance, falling, and their unit vectors as rows."""
    spectrum = Spectrum(matrix)
    number = np.arange(1, min(limit, spectrum.above(np.array([spectrum.error]))[0]) + 1)
    low, high = np.zeros(len(number)), np.full(len(number), spectrum.bound)
    values, vectors = np.zeros(len(number)), np.zeros((0, len(matrix)))
    while len(vectors) < len(number):
        for _ in range(4):
            middle = (low + high) / 2
            reached = spectrum.above(middle) >= number
            low, high = np.where(reached, middle, low), np.where(reached, high, middle)
        alone = (spectrum.above(low) == number) & (spectrum.above(high) == number - 1)
        while (at := len(vectors)) < len(number) and (alone[at] or high[at] - low[at] <= spectrum.error):
            value, vector = rayleigh_iteration(matrix, (low[at] + high[at]) / 2, vectors, spectrum.error)
            over, under = spectrum.above(np.array([value + spectrum.error, value - spectrum.error]))
            if not over < number[at] <= under and high[at] - low[at] > spectrum.error:
                break  # the iteration went to a neighbour: halve the interval again
            values[at], vectors = value, np.vstack([vectors, vector])
    return values, vectors


@dataclass
class Whitening:
    """What a set of vectors needs to be whitened: exact sums, and components as rows."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        middle, rest = np.divmod(self.sums, self.count)
        return (vectors - middle) - rest / self.count

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.components.T / np.sqrt(self.values)

    def deviations(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared length of ``count`` times the distance from the mean, in exact whole numbers,
        and whether it fits into 64 bits."""
        fits = ((self.centred(vectors) * self.count) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
        middle, rest = np.divmod(self.sums, self.count)
        return ((np.where(fits[:, None], vectors - middle, 0) * self.count - rest) ** 2).sum(axis=1), fits


def matrix_of(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors: each task sends one array."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix_of(b.column(0))).ravel() for b in batches if b.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["part"])

    sums = (rows.select("vector").mapInArrow(add, f"part array<{kind}>").select(F.posexplode("part"))
            .groupBy("pos").agg(F.sum("col").alias("total")).collect())
    return np.array([r.total for r in sorted(sums)])


def usable(rows: DataFrame) -> DataFrame:
    """The rows whose ``vector`` takes part."""
    rows = rows.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (F.size("vector") > 0))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == common.size) if common else rows


def fit_whitening(rows: DataFrame, components: int) -> Whitening | None:
    """Learn from all rows, whose ``vector`` holds whole numbers; None if there are none."""
    sums = summed(rows, lambda x: np.append(len(x), x.sum(axis=0)), "long")
    if not len(sums):
        return None
    fit = Whitening(int(sums[0]), sums[1:], np.zeros(0), np.zeros((0, len(sums) - 1)), 0.0)

    def scatter(vectors: np.ndarray) -> np.ndarray:
        centred = fit.centred(vectors)
        return centred.T @ centred

    size = len(fit.sums)
    covariance = summed(rows, scatter, "double").reshape(size, size) / fit.count
    fit.values, fit.components = leading_components((covariance + covariance.T) / 2, components)
    fit.trace = float(np.trace(covariance))
    return fit


def identity_error(rows: DataFrame, fit: Whitening) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    def scatter(vectors: np.ndarray) -> np.ndarray:
        white = fit.whiten(vectors)
        return white.T @ white

    size = len(fit.values)
    return float(np.abs(summed(rows, scatter, "double").reshape(size, size) / fit.count - np.eye(size)).max()) if size else 0.0


def whitened(rows: DataFrame, fit: Whitening) -> DataFrame:
    """Adds ``whitened``, one coordinate per component, and ``deviation``: the squared length of
    ``count`` times the distance from the mean, null where 64 bits can't hold it."""
    @F.pandas_udf("whitened array<double>, deviation long")
    def coordinates(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors) if len(vectors) else np.zeros((0, len(fit.sums)), np.int64)
        squares, fits = fit.deviations(x)
        return pd.DataFrame({"whitened": list(fit.whiten(x)), "deviation": pd.Series(squares, dtype="Int64").where(fits)})

    return rows.withColumn("_found", coordinates("vector")).select(*rows.columns, "_found.*")


def whitening_job(spark: SparkSession, folder: str, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whiten all embeddings, as fixed-point numbers: one row per vector and component.

    Entries that are not finite, or whose fixed-point form has over 40 bits, count as null.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    fixed = F.transform(scaled, lambda x: F.when(F.abs(x) < 2.0 ** 40, F.floor(x) + F.lit(offset).cast("long")))
    rows = usable(read_table(spark, folder, "embeddings").select("vec_id", fixed.alias("vector")))
    fit = fit_whitening(rows, components) or Whitening(0, np.zeros(0, int), np.zeros(0), np.zeros((0, 0)), 0.0)
    shares = F.array(*[F.lit(float(v / fit.trace)) for v in fit.values]).cast("array<double>")
    return (whitened(rows, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"),
                    F.lit(identity_error(rows, fit)).alias("identity_error")))
