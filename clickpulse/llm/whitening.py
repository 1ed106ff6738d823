"""Whitened embeddings: centred, uncorrelated, each direction with variance one.

Workers sum the scatter of all vectors around their mean, so that only one
matrix as wide as a vector reaches Spark's driver. Its pivoted Cholesky factor
is then rotated until its columns are orthogonal (one-sided Jacobi): the
squared norms of the columns are the eigenvalues of the covariance, and the
normalised columns the principal components. Working on the factor instead of
the matrix keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from clickpulse.llm.words import small_batches
from clickpulse.sources.tables import table_path

COMPONENTS = 32

# Vectors given as whole numbers: floor(SCALE * x) + OFFSET.
SCALE = 64
OFFSET = 1_000_000


@dataclass
class Whitening:
    """What ``fit_whitening`` learned from ``count`` vectors.

    ``centre + rest / count`` is their mean. ``centre`` is whole for vectors of
    whole numbers, so that ``rest``, the sum of what they exceed it by, is exact.
    """

    count: int
    centre: np.ndarray
    rest: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    trace: float


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is not null and holds no null or non-finite entry."""
    return vectors.where(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != float("inf"))))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Record batches, whose last column holds vectors of one size, with those vectors as a matrix."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, column: str, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(matrix)`` over all vectors, added up by task and then by Spark."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((part(m.astype(np.float64)) for _, m in _matrices(batches, size)), start=np.zeros(()))
        if total.ndim:
            row, col = np.indices(total.shape)
            yield pa.record_batch([row.ravel(), col.ravel(), total.ravel()], ["row", "col", "value"])

    sums = vectors.select(column).mapInArrow(add, "row long, col long, value double").groupBy("row", "col").agg(F.sum("value").alias("value"))
    cells = sums.toPandas()  # as many rows as the matrix has cells
    out = np.zeros((cells["row"].max() + 1, cells["col"].max() + 1))
    out[cells["row"], cells["col"]] = cells["value"]
    return out


def centred_scatter(vectors: DataFrame, column: str, size: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of vectors, their centre, the sum of what they exceed it by, and the scatter matrix around their mean.

    The centre is subtracted before entries are multiplied. For whole numbers
    it is the rounded mean: all sums are then exact while they stay below 2**53.
    """
    first = _summed(vectors, column, size, lambda m: np.vstack([np.full(size, len(m), np.float64), m.sum(axis=0)]))
    count, centre = int(first[0, 0]), first[1] / first[0, 0]
    if isinstance(vectors.schema[column].dataType.elementType, IntegralType):
        centre = np.round(centre)

    def products(matrix: np.ndarray) -> np.ndarray:
        beside = np.hstack([np.ones((len(matrix), 1)), matrix - centre])
        return beside.T @ beside

    sums = _summed(vectors, column, size, products).astype(np.longdouble)
    rest = sums[0, 1:]
    return count, centre, rest, sums[1:, 1:] - np.outer(rest, rest) / count


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to the positive semidefinite ``matrix``, one column for each rank.

    The next column always starts from the largest remaining diagonal entry.
    Rows keep the order of ``matrix``; in the order of the pivots, L is lower
    triangular. It ends when what remains of every diagonal entry is rounding.
    """
    diagonal = matrix.diagonal().copy()
    left, noise = diagonal.copy(), diagonal * len(matrix) * np.finfo(np.float64).eps
    factor = np.zeros((len(matrix), 0), matrix.dtype)
    while (left > noise).any():
        pivot = int(np.argmax(np.where(left > noise, left, 0)))
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left == 0] = 0  # rows of earlier pivots
        factor = np.column_stack([factor, column])
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to each other.

    A sweep meets every pair once, in rounds of pairs that share no column and
    are rotated together.
    """
    columns = factor.shape[1] + factor.shape[1] % 2
    out = np.zeros((len(factor), columns), factor.dtype)
    out[:, : factor.shape[1]] = factor
    close = max(len(factor), 1) * np.finfo(factor.dtype).eps
    for _ in range(sweeps):
        turned = False
        seats = np.arange(columns)
        for _ in range(columns - 1):
            i, j = seats[: columns // 2], seats[columns // 2 :][::-1]
            a, b = out[:, i], out[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > close * np.sqrt(aa * bb)
            if turn.any():
                turned = True
                i, j, a, b = i[turn], j[turn], a[:, turn], b[:, turn]
                slope = (bb[turn] - aa[turn]) / (2 * ab[turn])
                tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.sqrt(1 + slope**2))
                cosine = 1 / np.sqrt(1 + tangent**2)
                out[:, i], out[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
            seats = np.concatenate([seats[:1], np.roll(seats[1:], 1)])
        if not turned:
            break
    return out[:, : factor.shape[1]]


def fit_whitening(vectors: DataFrame, column: str, components: int = COMPONENTS) -> Whitening | None:
    """Learn the mean and the first ``components`` principal components of all vectors, largest variance first.

    All vectors have the same length and finite entries. There are fewer
    components where the vectors span fewer dimensions, none if all are equal;
    without vectors the result is None.
    """
    small_batches(vectors.sparkSession)
    first = vectors.select(F.size(column)).first()
    if first is None:
        return None
    count, centre, rest, scatter = centred_scatter(vectors, column, first[0])
    axes = orthogonal_columns(pivoted_cholesky(scatter / count))
    values = (axes**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")[:components]
    return Whitening(
        count,
        centre,
        rest.astype(np.float64),
        values[order].astype(np.float64),
        (axes[:, order] / np.sqrt(values[order])).T.astype(np.float64),
        float(scatter.trace() / count),
    )


def whiten(vectors: DataFrame, key: str, column: str, model: Whitening) -> DataFrame:
    """Each vector's ``key``, its ``whitened`` coordinates, and its ``deviation`` from the mean.

    ``deviation`` is ``count**2`` times the squared distance from the mean: for
    vectors of whole numbers an exact whole number, and null where 64 bits
    can't hold it.
    """
    axes = (model.components / np.sqrt(model.eigenvalues)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches, len(model.centre)):
            # count * (x - mean): whole numbers stay exact.
            beyond = model.count * (matrix - model.centre) - model.rest
            found = (beyond / model.count) @ axes
            fits = (beyond**2).sum(axis=1) < 2.0**62
            whole = np.where(fits[:, None], beyond, 0).astype(np.int64)
            lists = pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())
            yield pa.record_batch(
                [batch.column(0), lists, pa.array((whole * whole).sum(axis=1), mask=~fits)], [key, "whitened", "deviation"]
            )

    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, whitened array<double>, deviation long"
    return vectors.select(key, column).mapInArrow(project, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of whitened coordinates is from the identity: the largest difference of an entry."""
    count, _, _, scatter = centred_scatter(whitened, "whitened", components)
    return float(np.abs(scatter / count - np.eye(components)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's coordinates on the first 32 principal components of all embeddings, in units of their deviation.

    Embeddings that are null or hold a null or non-finite entry take no part,
    nor do those of another length than most. Each row counts, repeated ones
    too. The result is empty where no two embeddings differ.
    """
    vectors = usable_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), "embedding").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE) + OFFSET).alias("vector")
    )
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual:
        vectors = vectors.where(F.size("vector") == usual["size"])
    model = fit_whitening(vectors, "vector")
    if model is None or not len(model.eigenvalues):
        return spark.createDataFrame(
            [],
            "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double",
        )
    found = whiten(vectors, "vec_id", "vector", model)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.eigenvalues])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(identity_error(found, len(model.eigenvalues))).alias("identity_error"),
    )
