"""Whitening of embeddings: uncorrelated components of variance one.

The covariance comes from squares alone. With ``Var(a + b) = Var(a) + Var(b) +
2 Cov(a, b)``, the variances of all dimensions and of the sums of all pairs of
dimensions give every covariance. Entries are whole numbers, centred at the
whole number next to their mean before they are squared, so the sums are exact
whatever the order in which Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from campusflow.llm.stored import read_columns, stored

#: An entry c becomes the whole number floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Vectors handled at once, and entries too large to be meant.
ROWS, HUGE = 4096, 2.0 ** 30
_SUM = "decimal(38,0)"


def _whole(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the vectors of ``size`` entries that take part, and their
    entries as whole numbers."""
    at = np.flatnonzero(np.asarray(column.value_lengths().fill_null(0)) == size)
    flat = column.take(pa.array(at)).flatten().cast(pa.float64()).fill_null(np.nan)
    flat = np.asarray(flat).reshape(-1, size)
    good = (np.abs(flat) < HUGE).all(axis=1)  # false for NaN too
    return at[good], np.floor(flat[good] * SCALE).astype(np.int64) + SHIFT


def _exact(x: np.ndarray) -> np.ndarray:
    """The same numbers, as Python's where sums of their squares may not fit in 64 bits."""
    return x if np.abs(x).max(initial=0) < 1 << 20 else x.astype(object)


def _pieces(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part.column(column).cast(pa.list_(pa.float64()))


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each vector size and dimension in a task."""
    found: dict[int, list] = {}
    for _, column in _pieces(batches, 0):
        for size in np.unique(np.asarray(column.value_lengths().fill_null(0))).tolist():
            if size:
                x = _whole(column, size)[1]
                total = found.setdefault(size, [0, np.zeros(size, dtype=object)])
                total[0] += len(x)
                total[1] += x.sum(axis=0)
    rows = [(size, dim, n, int(total)) for size, (n, totals) in found.items() if n for dim, total in enumerate(totals)]
    yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.int32(), pa.int64(), pa.decimal128(38)))], ["size", "dim", "n", "total"])


@dataclass(frozen=True)
class Whitening:
    """Fitted components, numbered by falling variance.

    ``centre`` is the whole number next to each dimension's mean and ``rest``
    the sum of what is left after it is taken off. ``identity_error`` tells how
    far the covariance of the whitened vectors is from the identity."""

    n: int
    centre: np.ndarray
    rest: np.ndarray
    variances: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Rows of whole-number entries to components; NaN for components without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            out = ((x - self.centre) - (self.rest / self.n).astype(float)) @ self.vectors / np.sqrt(self.variances)
        out[:, self.variances <= 0] = np.nan
        return out

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """n squared times the squared distance from the mean, exactly."""
        y = _exact(x - self.centre)
        cross = (y.astype(object) if self.n > 1 << 32 else y) @ self.rest.astype(object if self.n > 1 << 32 else np.int64)
        return self.n ** 2 * (y * y).sum(axis=1).astype(object) - 2 * self.n * cross.astype(object) + int((self.rest ** 2).sum())


def covariance(vectors: DataFrame, n: int, centre: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The covariance of the vectors in the only column, from the squares of
    every dimension and of every sum of two, centred first."""
    size = len(centre)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size), dtype=object)
        for _, column in _pieces(batches, 0):
            y = np.asfortranarray(_exact(_whole(column, size)[1] - centre))
            for i in range(size):
                sums = y[:, i + 1:] + y[:, i:i + 1]
                total[i, i] += (y[:, i] ** 2).sum()
                total[i, i + 1:] += (sums * sums).sum(axis=0)
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array([int(t) for t in total[i, j]], pa.decimal128(38))], ["i", "j", "squares"])

    found = vectors.mapInArrow(squares, f"i int, j int, squares {_SUM}").groupBy("i", "j").agg(F.sum("squares").alias("squares")).collect()
    spread = np.zeros((size, size), dtype=object)  # n squared times the variance
    for i, j, total in found:
        spread[i, j] = n * int(total) - int(rest[i] + (rest[j] if i != j else 0)) ** 2
    own = spread.diagonal()
    out = np.empty((size, size))
    for i in range(size):
        out[i, i] = own[i] / n ** 2
        for j in range(i + 1, size):
            out[i, j] = out[j, i] = (spread[i, j] - own[i] - own[j]) / (2 * n ** 2)
    return out


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the components from all vectors; None if none takes part.

    Vectors take part unless they are null or empty, hold a null, NaN or
    infinite entry or one of 2**30 or more in size, or have another length than
    most (of equally frequent lengths the greatest counts)."""
    own = vectors.select(F.col(vector_col).alias("vector"))
    sums = stored(own.mapInArrow(_sums, f"size int, dim int, n long, total {_SUM}").groupBy("size", "dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")), "dimensions")
    most = sums.where("dim = 0").orderBy(F.desc("n"), F.desc("size")).first()
    if most is None:
        return None
    n, totals = most["n"], [int(r["total"]) for r in sums.where(F.col("size") == most["size"]).orderBy("dim").collect()]
    centre = np.array([(2 * t + n) // (2 * n) for t in totals], dtype=np.int64)
    rest = np.array([t - n * int(c) for t, c in zip(totals, centre)], dtype=object)
    cov = covariance(own, n, centre, rest)
    variances, basis = np.linalg.eigh(cov)
    order = np.argsort(-variances, kind="stable")[:components]
    variances, basis, trace = variances[order], basis[:, order], cov.trace()
    variances = np.where(variances > len(centre) * np.finfo(float).eps * trace, variances, 0.0)
    basis = basis * np.where(np.take_along_axis(basis, np.abs(basis).argmax(axis=0)[None], 0) < 0, -1, 1)
    fitted = Whitening(n, centre, rest, variances, basis, variances / trace if trace else np.full(len(order), np.nan))
    return replace(fitted, identity_error=_identity_error(own, fitted))


def _identity_error(own: DataFrame, fitted: Whitening) -> float | None:
    """Whiten everything once and compare its covariance with the identity."""
    kept = np.flatnonzero(fitted.variances > 0)
    if not len(kept):
        return None

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(kept) + 1, len(kept)))
        for _, column in _pieces(batches, 0):
            out = fitted.whiten(_whole(column, len(fitted.centre))[1])[:, kept]
            total[:-1] += out.T @ out
            total[-1] += out.sum(axis=0)
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "total"])

    table = np.zeros((len(kept) + 1, len(kept)))
    for i, j, total in own.mapInArrow(products, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total")).collect():
        table[i, j] = total / fitted.n
    return float(np.abs(table[:-1] - np.outer(table[-1], table[-1]) - np.eye(len(kept))).max())


def whiten(vectors: DataFrame, fitted: Whitening | None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, component, n, deviation, whitened, explained, identity_error)``,
    a row for each vector that takes part and each component.

    ``n`` counts the vectors that were fitted, ``deviation`` is the squared
    distance from their mean times n squared, exactly, and ``explained`` the
    component's share of all variance. Components without variance are null in
    ``whitened``. Repeated rows and ids count as often as they come; null ids
    are fine. Other columns are ignored.
    """
    own = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    schema = f"id {own.schema['id'].dataType.simpleString()}, component int, n long, deviation {_SUM}, whitened double, explained double, identity_error double"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    many = len(fitted.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, column in _pieces(batches, 1):
            at, x = _whole(column, len(fitted.centre))
            rows = len(at) * many
            yield pa.RecordBatch.from_arrays([
                part.column(0).take(pa.array(np.repeat(at, many))), pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(at))), pa.array(np.full(rows, fitted.n)),
                pa.array([int(d) for d in fitted.deviations(x)], pa.decimal128(38)).take(pa.array(np.repeat(np.arange(len(at)), many))),
                pa.array(fitted.whiten(x).ravel(), from_pandas=True), pa.array(np.tile(fitted.explained, len(at)), from_pandas=True),
                pa.array([fitted.identity_error] * rows, pa.float64())], ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return own.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings in their eight strongest components."""
    vectors = read_columns(spark, sf_dir, "embeddings", "vec_id", "embedding")
    out = whiten(vectors, fit_whitening(vectors))
    return out.withColumnRenamed("id", "vec_id").withColumn("deviation", F.col("deviation").try_cast("long"))
