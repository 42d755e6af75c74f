"""Whitening of embedding tables: uncorrelated components of equal variance.

The covariance is summed by Spark and is only as large as the square of the vector length.
Its components come from spectral divide and conquer. The polar factor of the shifted
covariance, found by dynamically weighted Halley steps on QR factors (QDWH), has the
eigenvalues 1 and -1, for components above and below the shift. So it gives the projectors
on both invariant subspaces. Each subspace is split again until single components are left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ..session import checkpoint, ship_code
from .vectors import add_up, int_matrix

EPS = float(np.finfo(float).eps)
SHIFTS = (0.0, 0.05, -0.05, 0.2, -0.2, 0.5, -0.5)  # in standard deviations of the eigenvalues from their mean


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a square matrix that isn't singular to working precision."""
    n = len(a)
    x, low = a / np.linalg.norm(a), EPS  # singular values of x lie between low and 1
    for _ in range(12):
        d = (4 * (1 - low**2) / low**4) ** (1 / 3)
        root = math.sqrt(1 + d)
        p = root + math.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        both, _ = np.linalg.qr(np.vstack([math.sqrt(r) * x, np.eye(n)]))
        after = q / r * x + (p - q / r) / math.sqrt(r) * both[:n] @ both[n:].T
        low = min(1.0, low * (p + q * low**2) / (1 + r * low**2))
        moved, x = np.linalg.norm(after - x), after
        if 1 - low < 10 * EPS and moved < n * 1e-8:  # steps converge with the cube of the error
            break
    return x


def _basis(projector: np.ndarray, rank: int) -> np.ndarray:
    """Orthonormal columns that span what a projector keeps."""
    columns = np.random.default_rng(rank).normal(size=(len(projector), rank))
    for _ in range(3):
        columns, _ = np.linalg.qr(projector @ columns)
    return columns


def split_spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bases of the subspaces of a symmetric matrix with eigenvalues above and below a shift between them."""
    n = len(a)
    mean = np.trace(a) / n
    spread = np.linalg.norm(a - mean * np.eye(n)) / math.sqrt(n)
    for shift in (float(np.median(np.diag(a))), *(mean + s * spread for s in SHIFTS)):
        factor = polar_factor(a - shift * np.eye(n))
        upper = (factor + factor.T) / 4 + np.eye(n) / 2
        rank = round(float(np.trace(upper)))
        # where an eigenvalue equals the shift, its projector is neither 0 nor 1
        if 0 < rank < n and np.linalg.norm(upper @ upper - upper) < n * 1e-12:
            return _basis(upper, rank), _basis(np.eye(n) - upper, n - rank)
    raise ArithmeticError("no shift splits the spectrum")


def leading_components(a: np.ndarray, wanted: int, size: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    n = len(a)
    size = np.linalg.norm(a) if size is None else size
    values = np.diag(a)
    if n == 1 or np.linalg.norm(a - values.mean() * np.eye(n)) <= 8 * n * EPS * size:
        order = np.argsort(-values, kind="stable")[:wanted]
        return values[order], np.eye(n)[:, order]
    found = []
    for basis in split_spectrum(a):
        if wanted > 0:
            part = basis.T @ a @ basis
            e, v = leading_components((part + part.T) / 2, wanted, size)
            found.append((e, basis @ v))
            wanted -= len(e)
    return np.concatenate([e for e, _ in found]), np.hstack([v for _, v in found])


@dataclass
class Whitening:
    """What it takes to whiten a vector x: project x - sums/n on the directions."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: list[float | None]
    identity_error: float | None = None

    @property
    def dim(self) -> int:
        return len(self.sums)

    def centred(self, column: pa.Array) -> np.ndarray:
        """n times the distance of each component from its mean, as exact whole numbers."""
        return self.n * int_matrix(column, self.dim) - self.sums


def _products(rows: DataFrame, model: Whitening, directions: np.ndarray | None) -> np.ndarray:
    """Covariance of the centred vectors, or of their projections, summed by task and then by Spark."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            x = model.centred(batch["x"]) / model.n
            x = x if directions is None else x @ directions
            total = total + x.T @ x / model.n
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], names=["key", "values"])

    found = add_up(rows.mapInArrow(multiply, "key int, values array<double>"))
    return np.array([found[key] for key in sorted(found)])


def fit_whitening(vectors: DataFrame, components: int, vector_col: str = "x") -> Whitening | None:
    """Learn the leading components of the different vectors in a column of whole-number arrays.

    Copies of a vector count once. Null vectors are left out, and so are those of another
    length than most have (the shortest, at a tie). There are at most as many components as
    the vectors are long. A component without variance can't be whitened: its direction is NaN.
    An empty table gives None.
    """
    ship_code(vectors.sparkSession)
    x = vectors.select(F.col(vector_col).alias("x")).where(F.size("x") > 0)
    usual = x.groupBy(F.size("x").alias("dim")).count().orderBy(F.desc("count"), "dim").first()
    if usual is None:
        return None
    dim = usual["dim"]
    rows = checkpoint(x.where(F.size("x") == dim).distinct())

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(dim + 1, np.int64)
        for batch in batches:
            sums += np.append(int_matrix(batch["x"], dim).sum(axis=0), batch.num_rows)
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([sums], pa.list_(pa.int64()))],
                                         names=["key", "values"])

    *sums, n = add_up(rows.mapInArrow(total, "key int, values array<long>"))[0].tolist()
    model = Whitening(n, np.array(sums, np.int64), np.empty((dim, 0)), [])
    covariance = _products(rows, model, None)
    spread = float(np.trace(covariance))
    values, directions = leading_components(covariance, min(components, dim))
    varied = values > dim * EPS * max(spread, 1.0)
    model.directions = np.where(varied, directions / np.sqrt(np.where(varied, values, 1.0)), np.nan)
    model.explained = [float(v) / spread if spread else None for v in values]
    if varied.any():
        white = _products(rows, model, model.directions[:, varied])
        model.identity_error = float(np.abs(white - np.eye(len(white))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "x") -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` of each vector of the model's length, repeated rows included.

    ``whitened`` has one number for each component, null where that has no variance. ``deviation`` is the
    squared distance of n times the vector from the sums, null if a long can't hold it. Other columns aren't read.
    """
    ship_code(vectors.sparkSession)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = model.centred(batch["x"])
            fits = (away.astype(float) ** 2).sum(axis=1) < 2.0**63 * 0.999
            white = away / model.n @ model.directions
            flat = pa.array(white.ravel(), from_pandas=True)  # NaN becomes null
            ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array((away * fits[:, None]) ** 2 @ np.ones(model.dim, np.int64), mask=~fits),
                 pa.ListArray.from_arrays(ends, flat)], names=["id", "deviation", "whitened"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("x")).where(F.size("x") == model.dim)
    return rows.mapInArrow(project, StructType([rows.schema["id"], StructField("deviation", LongType()),
                                                StructField("whitened", ArrayType(DoubleType()))]))
