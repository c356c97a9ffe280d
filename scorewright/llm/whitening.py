"""Whitening of embeddings: uncorrelated components of unit variance, strongest first."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorewright.llm.tables import read_table, stored

COMPONENTS = 32
ADDERS = 64
EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal factor of a symmetric matrix's polar decomposition, by weighted Halley steps.

    It has the eigenvectors of ``a`` with the signs of the eigenvalues. ``low`` bounds the least
    singular value from below; the weights follow from it, so six or seven steps are enough.
    """
    size = len(a)
    eye = np.eye(size)
    x = a / np.linalg.norm(a)
    low = max(EPS, np.linalg.norm(x, -2) * 0.9)
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        first = root + np.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * root))) / 2
        second = (first - 1) ** 2 / 4
        third = first + second - 1
        if third > 100:  # stacked QR: stable however small the singular values are
            q, _ = np.linalg.qr(np.vstack((np.sqrt(third) * x, eye)))
            new = second / third * x + (first - second / third) / np.sqrt(third) * q[:size] @ q[size:].T
        else:
            new = second / third * x + (first - second / third) * np.linalg.solve(eye + third * x.T @ x, x.T).T
        moved = np.linalg.norm(new - x)
        x, low = (new + new.T) / 2, min(1.0, low * (first + second * square) / (1 + third * square))
        if moved < np.cbrt(EPS) / 10 and 1 - low < 10 * EPS:
            break
    return x


def spectral_split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift inside the spectrum.

    The shift is the mean eigenvalue, or a value near it where an eigenvalue lies on the mean.
    None if all eigenvalues are equal up to rounding.
    """
    size = len(a)
    mean = np.trace(a) / size
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if spread <= 4 * EPS * np.linalg.norm(a):
        return None
    pick = np.random.default_rng(size)
    for step in (0, 0.05, -0.05, 0.13, -0.13, 0.31, -0.31, 0.5, -0.5):
        above = (polar_factor(a - (mean + step * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(above))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            bases = []
            for projector, columns in ((above, rank), (np.eye(size) - above, size - rank)):
                basis = pick.standard_normal((size, columns))
                for _ in range(3):
                    basis, _ = np.linalg.qr(projector @ basis)
                bases.append(basis)
            return bases[0], bases[1]
    raise ArithmeticError("no shift separates the eigenvalues")


def eigen_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and its unit eigenvectors as columns.

    Spectral divide and conquer: the matrix is split into its parts on two invariant subspaces
    until every part is a single component or a multiple of the identity.
    """
    found: list[np.ndarray] = []
    left = [np.eye(len(a))]
    while left:
        basis = left.pop()
        part = basis.T @ a @ basis
        halves = spectral_split((part + part.T) / 2) if basis.shape[1] > 1 else None
        if halves:
            left += [basis @ half for half in halves]
        elif basis.shape[1]:
            found.append(basis)
    vectors, _ = np.linalg.qr(np.hstack(found)) if found else (a, a)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sum_over_rows(df: DataFrame, vector: str, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``part(rows)`` over all batches of vectors, added up by task and then by group of tasks."""
    size = part(np.zeros((1, width), kind)).size

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            total += part(_matrix(batch.column(0), width)).ravel()
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for sums in batch.column(0):
                total += np.frombuffer(sums.as_py(), kind)
        yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

    parts = df.select(F.col(f"`{vector}`").alias("vector")).mapInArrow(add, "sums binary").repartition(ADDERS)
    return sum((np.frombuffer(r.sums, kind) for r in parts.coalesce(8).mapInArrow(merge, "sums binary").collect()), np.zeros(size, kind))


def covariance(df: DataFrame, vector: str, width: int, count: int, sums: np.ndarray) -> np.ndarray:
    """Covariance of whole-number or floating vectors, with divisor ``count``.

    Rows are centred before they are multiplied. ``count * row - sums`` is exact for whole
    numbers, so values far from zero lose no digits.
    """

    def products(rows: np.ndarray) -> np.ndarray:
        centred = (count * rows - sums) / count
        return centred.T @ centred

    return _sum_over_rows(df, vector, width, products, "f8").reshape(width, width) / count


@dataclass
class Whitening:
    """Row count, sums per dimension, eigenvalues (falling) and eigenvectors of the fitted rows."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray

    @property
    def usable(self) -> int:
        """Components that vary at all; others cannot be scaled to unit variance."""
        return int((self.variances > self.variances.sum() * len(self.variances) * EPS * 8).sum()) if self.count else 0


def usual_width(df: DataFrame, vector: str) -> int:
    """The most frequent length of the vectors (the larger one of a tie), 0 for an empty table."""
    sizes = df.where(F.col(f"`{vector}`").isNotNull()).groupBy(F.size(f"`{vector}`").alias("width")).count()
    top = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    return top.width if top else 0


def fit_whitening(df: DataFrame, vector: str, width: int) -> Whitening:
    """Fit to every row of ``df``, whose ``vector`` holds ``width`` whole numbers (array<long>)."""
    count = df.count()
    if not count or not width:
        return Whitening(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))
    sums = _sum_over_rows(df, vector, width, lambda rows: rows.sum(axis=0), "i8")
    return Whitening(count, sums, *eigen_components(covariance(df, vector, width, count, sums)))


def whiten(df: DataFrame, model: Whitening, keep: list[str], vector: str, components: int = COMPONENTS) -> DataFrame:
    """``keep`` columns and ``whitened``: each row's strongest components, of unit variance over the fitted rows.

    There are as many as asked for, or as the fitted rows have directions in which they vary.
    The projection is broadcast; it has ``width`` times ``components`` numbers.
    """
    components = min(components, model.usable)
    scaled = model.vectors[:, :components] / np.sqrt(model.variances[:components])
    shared = df.sparkSession.sparkContext.broadcast((model.count, model.sums, scaled))
    kept = df.select(*[F.col(f"`{c}`") for c in keep]).schema
    schema = kept.add("whitened", T.ArrayType(T.DoubleType()))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, matrix = shared.value
        for batch in batches:
            rows = _matrix(batch.column(0), len(sums))
            found = (count * rows - sums) / max(1, count) @ matrix
            offsets = np.arange(len(rows) + 1, dtype=np.int32) * matrix.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(offsets), pa.array(found.ravel(), pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], whitened], names=schema.names)

    names = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)]
    return df.select(F.col(f"`{vector}`").alias("vector"), *names).mapInArrow(project, schema)


def finite(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor non-finite entries."""
    return vector.isNotNull() & F.forall(vector, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))


def whitened_components(df: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per embedding and component, with figures that show how well the whitening fits.

    Embeddings are taken as fixed-point numbers, ``floor(64 * value) + 1000000``, so sums are
    exact. Returns ``id_column``, ``component`` (from 1, by falling variance), ``n`` (fitted
    rows), ``deviation`` (squared distance from the mean, times ``n`` squared; null beyond a long),
    ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (largest entry by which the covariance of all whitened rows differs from the identity).

    Null vectors and those with null, infinite or NaN entries are left out, as are vectors whose
    length differs from most. Repeated rows count and return as often as they occur; null ids
    stay null. Directions without variance have no component, so equal vectors give no rows.
    """
    usable = df.where(finite(F.col(f"`{vector}`")))
    width = usual_width(usable, vector)
    fixed = F.transform(f"`{vector}`", lambda v: F.floor(v.cast("double") * 64).cast("long") + 1_000_000)
    rows = stored(usable.where((F.size(f"`{vector}`") == width) & F.lit(width > 0)).select(F.col(f"`{id_column}`").alias("id"), fixed.alias("fixed")), "whitening")
    model = fit_whitening(rows, "fixed", width)
    wide = F.lit(0).cast("decimal(38,0)")
    apart = F.zip_with("fixed", F.lit(model.sums.tolist()).cast("array<long>"), lambda x, s: (x * model.count - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, wide, lambda total, x: (total + x * x).cast("decimal(38,0)")).try_cast("long")
    white = stored(whiten(rows.withColumn("deviation", deviation), model, ["id", "deviation"], "fixed", components), "whitening")
    found = min(components, model.usable)
    error = 0.0
    if found:
        sums = _sum_over_rows(white, "whitened", found, lambda r: r.sum(axis=0), "f8")
        error = float(np.abs(covariance(white, "whitened", found, model.count, sums) - np.eye(found)).max())
    shares = F.lit((model.variances / (model.variances.sum() or 1.0))[:found].tolist()).cast("array<double>")
    each = white.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return each.select(
        F.col("id").alias(id_column), (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
        "deviation", "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest whitened components of every embedding."""
    return whitened_components(read_table(spark, data_dir, "embeddings"))
