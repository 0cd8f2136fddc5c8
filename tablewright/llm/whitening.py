"""Whitening of embeddings: leading principal components, each scaled to unit variance.

Vectors are turned into whole numbers first, so that sums over any number of rows are exact and
don't depend on their order. Every task adds up the products of its centred vectors; the sum over
all tasks is one small matrix. Its leading eigenvectors are found on that matrix alone:
Householder reflections make it tridiagonal, bisection on Sturm counts gives the eigenvalues, and
inverse iteration the vectors, kept at right angles within groups of close eigenvalues. The
components then go to every task, which projects its vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.frames import store

MOST_COMPONENTS = 32
#: A component whose variance is below this share of the greatest one holds rounding errors only.
LEAST_VARIANCE = 1e-10
#: Eigenvalues closer than this share of the greatest one get vectors made orthogonal to each other.
CLOSE = 1e-3


@dataclass
class Basis:
    """What ``whiten`` fitted: rows, variance share of each component, and how far the result is from white."""

    rows: int
    explained: list[float]
    identity_error: float


def fixed_point(vector: Column, scale: int = 64, offset: int = 1_000_000) -> Column:
    """Entries as whole multiples of ``1 / scale``, rounded down and moved by ``offset`` above zero.

    An entry that is null, not a finite number or beyond 2**50 becomes null.
    """
    usable = lambda c: F.abs(c.cast("double")) < 2.0 ** 50  # false for NaN, which counts as greater
    return F.transform(vector, lambda c: F.when(usable(c), F.floor(c.cast("double") * scale).cast("long") + offset))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a batch as rows of ``size`` entries; shorter ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if (lengths == size).all():
        return flat.reshape(len(lengths), size)
    out = np.zeros((len(lengths), size), flat.dtype)
    out[np.arange(size) < lengths[:, None]] = flat
    return out


def product_sums(vectors: DataFrame, column: str, centre: np.ndarray) -> np.ndarray:
    """Sum over all rows of the products of ``(vector - centre, 1)`` with itself, a matrix of one row more.

    Each task adds up its own rows, and the tasks' matrices are added row by row in several tasks.
    """
    size = len(centre)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, 8192):
                part = _matrix(batch.column(0).slice(at, 8192), size) - centre
                part = np.hstack([part, np.ones((len(part), 1))])
                total += part.T @ part
        yield rows(enumerate(total))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, row in zip(batch.column(0).to_pylist(), _matrix(batch.column(1), size + 1)):
                total[i] = total.get(i, 0) + row
        yield rows(total.items())

    def rows(found) -> pa.RecordBatch:
        found = list(found)
        return pa.RecordBatch.from_pydict({
            "i": pa.array([i for i, _ in found], pa.int32()), "row": pa.array([r for _, r in found], pa.list_(pa.float64()))})

    parts = vectors.select(column).mapInArrow(multiply, "i int, row array<double>")
    out = np.zeros((size + 1, size + 1))
    for r in parts.repartition("i").mapInArrow(add, "i int, row array<double>").toLocalIterator():
        out[r["i"]] = r["row"]
    return out


def covariance(products: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) from ``product_sums`` about a centre close to the mean."""
    n = products[-1, -1]
    mean = products[-1, :-1] / n
    return products[:-1, :-1] / n - np.outer(mean, mean)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, second diagonal and Householder reflections that bring a symmetric matrix to that form."""
    a = matrix.copy()
    reflections = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        edge = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= edge
        length = np.linalg.norm(v)
        v = v / length if length else v
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        a[k + 1, k] = edge if length else 0.0
        reflections.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` greatest eigenvalues, falling, by bisection on the number of eigenvalues below a value."""
    around = np.abs(np.concatenate([[0], off])) + np.abs(np.concatenate([off, [0]]))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    below_wanted = len(diagonal) - 1 - np.arange(k)
    tiny = np.finfo(float).tiny ** 0.5
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below, q = np.zeros(k, int), np.ones(k)
        for d, e in zip(diagonal, np.concatenate([[0], off])):
            q = d - middle - e * e / q
            q = np.where(np.abs(q) < tiny, -tiny, q)
            below += q < 0
        high = np.where(below > below_wanted, middle, high)
        low = np.where(below > below_wanted, low, middle)


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors (columns) of a tridiagonal matrix for its falling eigenvalues ``values``."""
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    size = max(np.abs(whole).sum(0).max(), np.finfo(float).tiny)
    out = np.zeros((len(diagonal), len(values)))
    random, first = np.random.default_rng(1), 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLOSE * size:
            first = j
        near = out[:, first:j]
        # equal eigenvalues are moved apart a little, which keeps the equations solvable
        shifted = whole - (value - (1 + j - first) * np.finfo(float).eps * size) * np.eye(len(diagonal))
        x = random.standard_normal(len(diagonal))
        for _ in range(5):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            for _ in range(2):
                x -= near @ (near.T @ x)
        out[:, j] = x / np.linalg.norm(x)
    return out


def principal_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Components without variance, as when there are fewer rows than dimensions, are left out.
    """
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(most, len(matrix)))
    values = values[values > max(values[0], 0) * LEAST_VARIANCE] if len(values) else values
    vectors = eigenvectors(diagonal, off, values)
    for k in range(len(reflections) - 1, -1, -1):
        v = reflections[k]
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors


def whiten(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = MOST_COMPONENTS
) -> tuple[DataFrame, Basis]:
    """``id_col, deviation, whitened`` for every row of ``vectors``, whose entries are whole numbers.

    All rows are fitted, repeated ones as often as they occur. ``deviation`` is the squared distance
    of ``rows * vector`` from the sum of all vectors, null beyond 64 bits; ``whitened`` has one entry
    for each component with variance. A vector shorter than the longest one is filled up with zeros.
    Rows with a null vector or entry are left out. Without rows the result is empty.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda c: c.isNull()))
    sums = dict(rows.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col")).collect())
    n, total = rows.count(), np.array([sums[i] for i in range(len(sums))], np.int64)
    size = len(total)
    centre = np.array([round(int(s) / n) for s in total], np.int64)
    matrix = covariance(product_sums(rows, "vector", centre)) if size else np.zeros((0, 0))
    values, components = principal_components(matrix, most) if size else (np.zeros(0), np.zeros((0, 0)))
    off_centre = np.array([int(s) - n * int(c) for s, c in zip(total, centre)], float) / max(n, 1)
    fitted = vectors.sparkSession.sparkContext.broadcast((total, centre, off_centre, components / np.sqrt(values)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, centre, off_centre, scaled = fitted.value
        for batch in batches:
            x = _matrix(batch.column("vector"), size)
            apart = x * n - total
            too_far = (apart.astype(float) ** 2).sum(1) > 2.0 ** 63 * (1 - 1e-9)
            white = (x - centre - off_centre) @ scaled
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array((apart * apart).sum(1), pa.int64(), mask=too_far),
                pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())],
                names=[id_col, "deviation", "whitened"])

    kind = vectors.select(id_col).schema[0].dataType.simpleString()
    out = store(rows.mapInArrow(project, f"`{id_col}` {kind}, deviation long, whitened array<double>"), "whitened")
    error = 0.0
    if len(values):
        error = float(np.abs(covariance(product_sums(out, "whitened", np.zeros(len(values)))) - np.eye(len(values))).max())
    return out, Basis(n, (values / matrix.trace()).tolist() if len(values) else [], error)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the 32 leading components of all of them, one row per component."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    white, basis = whiten(table.select("vec_id", fixed_point(F.col("embedding")).alias("embedding")))
    component = F.col("pos") + 1
    return white.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id", component.alias("component"), F.lit(basis.rows).cast("long").alias("n"), "deviation", F.col("col").alias("whitened"),
        F.get(F.array(*map(F.lit, basis.explained)).cast("array<double>"), F.col("pos")).alias("explained"),
        F.lit(basis.identity_error).alias("identity_error"))
