"""Nearest neighbours by inner product along shifted Hilbert curves.

Vectors are projected at random onto a few dimensions, shifted, and put in
the order of a Hilbert curve, several times over. Each ordering is cut into
ranges of equal size. A query is compared with the ranges around its own
place in every ordering, and the best of all orderings are merged.

How far to look is measured: for a bounded sample of queries the true
neighbours are found among all vectors, and the window is made wide enough
to hold the wanted share of them. Clustered vectors need narrow windows.
Directionless ones need windows that hold most vectors, with any index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from campusflow.llm.stored import read_columns
from campusflow.llm.words import mix, seeds

CURVES, DIMENSIONS, BITS = 8, 4, 12
#: Share of true neighbours that the windows must hold for the sample.
RECALL = 0.96
#: Queries that the window is measured on, and vectors that the ranges are cut by.
SAMPLE_QUERIES, SAMPLE_VECTORS = 256, 200_000
#: Vectors of a range, about; with more than RANGES ranges they grow instead.
RANGE_ROWS, RANGES = 2048, 20_000


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell ``(row, dimension)`` of a grid with ``2**bits``
    steps a side on the Hilbert curve, whose neighbours are adjacent cells.

    From the coarsest bit down, each dimension whose bit is set mirrors the
    finer bits of the first one, else swaps them with it; the remaining bits
    are a Gray code of the place."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for axis in range(len(x)):
            high = (x[axis] >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[axis]) & finer)
            x[0] ^= np.where(high, finer, swap)
            x[axis] ^= swap
    place, parity = np.zeros(cells.shape[0], dtype=np.int64), np.zeros(cells.shape[0], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            parity ^= (x[axis] >> bit) & 1
            place = (place << 1) | parity
    return place


@dataclass(frozen=True)
class Curves:
    """Random projections with shifts, and where each ordering is cut."""

    projections: np.ndarray
    shifts: np.ndarray
    longest: float
    cuts: np.ndarray

    @classmethod
    def draw(cls, size: int, longest: float, seed: int = 0) -> Curves:
        draw = np.random.default_rng(seed)
        axes = [np.linalg.qr(draw.normal(size=(size + 1, min(size + 1, DIMENSIONS))))[0] for _ in range(CURVES)]
        return cls(np.stack(axes), draw.uniform(size=(CURVES, axes[0].shape[1])), longest, np.zeros((CURVES, 0), np.uint64))

    def keys(self, ids: np.ndarray, vectors: np.ndarray, query: bool) -> np.ndarray:
        """The place of each vector in every ordering. One more coordinate
        gives all vectors one length, which turns the largest inner product
        into the least distance. Equal places are told apart by id, so that
        many equal vectors still fill several ranges."""
        own = vectors / np.maximum(self.longest, 1e-300)
        rest = np.sqrt(np.maximum(0, 1 - (own ** 2).sum(axis=1)))
        if query:
            own, rest = own / np.maximum(np.sqrt((own ** 2).sum(axis=1)), 1e-300)[:, None], np.zeros(len(own))
        own = np.column_stack([own, rest])
        # A coordinate of a random direction is mostly within three times this.
        spread = 3 / np.sqrt(own.shape[1])
        out = np.empty((len(own), CURVES), dtype=np.uint64)
        for curve, (axes, shift) in enumerate(zip(self.projections, self.shifts)):
            cells = (np.clip(own @ axes / spread, -1, 1) + 1 + 2 * shift) / 4 * (2 ** BITS - 1)
            out[:, curve] = hilbert_index(cells.astype(np.int64), BITS).astype(np.uint64)
        room = np.uint64(63 - BITS * self.projections.shape[2])
        return (out << room) | (mix(ids.astype(np.uint64) * seeds(1)[0])[:, None] >> (np.uint64(64) - room))

    def ranges(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(cuts, keys[:, c], side="right") for c, cuts in enumerate(self.cuts)], axis=1)


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, size)


def best(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, own: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` nearest ids and exact scores; ``rough`` holds the scores up
    to rounding. Equal scores come by id; an id counts once, ``own`` never."""
    keep = np.flatnonzero(ids != own)
    if len(keep) > top:
        least = np.partition(rough[keep], len(keep) - top)[len(keep) - top]
        keep = keep[rough[keep] >= least - 1e-9 * max(1.0, abs(least))]
    scores = (vectors[keep] * query).sum(axis=1)
    return _first(ids[keep], scores, top)


def _first(ids: np.ndarray, scores: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))
    ids, scores = ids[order], scores[order]
    _, once = np.unique(ids, return_index=True)
    once = np.sort(once)[:top]
    return ids[once], scores[once]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(points: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *, top: int = 20, recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, id, score)``: for every query row the ``top`` other
    rows of the largest inner product that were found, nearest first.

    Rows take no part if the id is null or the vector is null, all zero, of
    another length than most, or holds a null or non-finite value. Equal
    scores are ranked by id. Rows that repeat an id count as one, with the
    best score. With fewer others than ``top``, all are returned. Every row
    is indexed; the samples only place cuts and measure the window.
    """
    rows = points.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & _usable(F.col("vector")))
    shape = rows.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)).alias("m")).orderBy(F.desc("n"), "size").first()
    schema = "query_id long, rank int, id long, score double"
    if shape is None:
        return points.sparkSession.createDataFrame([], schema)
    size, total, longest = shape["size"], shape["n"], float(np.sqrt(shape["m"]))
    rows = rows.where(F.size("vector") == size)
    curves = Curves.draw(size, longest)
    pick = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 30)) / (1 << 30)

    def keys_only(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = curves.keys(np.asarray(batch.column(0)), _matrix(batch.column(1), size), False)
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, c].astype(np.int64)) for c in range(CURVES)], [f"k{c}" for c in range(CURVES)])

    ranges = int(min(RANGES, -(-total // RANGE_ROWS)))
    drawn = rows.where(pick < SAMPLE_VECTORS / total).select("id", "vector").mapInArrow(keys_only, ", ".join(f"k{c} long" for c in range(CURVES))).toPandas().to_numpy().astype(np.uint64)
    at = np.sort(drawn, axis=0)[(np.arange(1, ranges) * len(drawn)) // ranges]
    curves = Curves(curves.projections, curves.shifts, longest, at.T.copy())

    asked = rows.where("asks")
    rate = SAMPLE_QUERIES / max(1, asked.count())
    tried = asked.where(pick < rate).select("id", "vector").toPandas()
    reach = _measure(rows, tried, curves, size, top, recall) if ranges > 1 and len(tried) else ranges

    def placed(spread: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = curves.ranges(curves.keys(np.asarray(batch.column(0)), _matrix(batch.column(1), size), spread > 0))
                # Every row goes to its range, a query also to those around it.
                near = own[:, :, None] + np.arange(-spread, spread + 1)
                row, curve, step = np.nonzero((near >= 0) & (near < ranges))
                for k in range(0, len(row), 20_000):
                    r, c = row[k:k + 20_000], curve[k:k + 20_000]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32()), pa.array(near[r, c, step[k:k + 20_000]], pa.int32()), batch.column(0).take(pa.array(r)), batch.column(1).take(pa.array(r))], ["curve", "range", "id", "vector"])
        return run

    kind = f"curve int, range int, id long, vector {rows.schema['vector'].dataType.simpleString()}"
    reach = min(reach, ranges)
    there = rows.select("id", "vector").mapInArrow(placed(0), kind).groupBy("curve", "range")
    asking = asked.select("id", "vector").mapInArrow(placed(max(1, reach)), kind).groupBy("curve", "range")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, queries = np.asarray(left["id"]), np.asarray(right["id"])
        found = []
        if len(ids) and len(queries):
            vectors, asks = _matrix(left["vector"], size), _matrix(right["vector"], size)
            for k in range(0, len(queries), 512):
                rough = asks[k:k + 512] @ vectors.T
                found += [best(q, ids, vectors, r, own, top) for q, r, own in zip(asks[k:k + 512], rough, queries[k:k + 512])]
        else:
            queries = queries[:0]
        return pa.table({"query_id": pa.array(queries, pa.int64()), "ids": pa.array([i for i, _ in found], pa.list_(pa.int64())), "scores": pa.array([s for _, s in found], pa.list_(pa.float64()))})

    def merge(group: pa.Table) -> pa.Table:
        ids, scores = (np.asarray(group[c].combine_chunks().flatten()) for c in ("ids", "scores"))
        ids, scores = _first(ids, scores, top)
        return pa.table({"query_id": pa.array(np.full(len(ids), group["query_id"][0].as_py()), pa.int64()), "rank": pa.array(np.arange(1, len(ids) + 1), pa.int32()), "id": ids, "score": scores})

    found = there.cogroup(asking).applyInArrow(compare, "query_id long, ids array<long>, scores array<double>")
    return found.groupBy("query_id").applyInArrow(merge, schema)


def _measure(rows: DataFrame, tried, curves: Curves, size: int, top: int, recall: float) -> int:
    """How many ranges to either side hold the wanted share of the sampled
    queries' true neighbours, found by comparing them with all rows."""
    queries, asks = tried["id"].to_numpy(), np.stack(tried["vector"]).astype(np.float64)
    places = curves.ranges(curves.keys(queries, asks, True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = np.asarray(batch.column(0)), _matrix(batch.column(1), size)
            own = curves.ranges(curves.keys(ids, vectors, False))
            order = np.argsort(ids, kind="stable")
            for k, rough in enumerate(asks @ vectors.T):
                near, scores = best(asks[k], ids, vectors, rough, queries[k], top)
                steps = np.abs(own[order[np.searchsorted(ids, near, sorter=order)]] - places[k]).min(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(near), k)), pa.array(near), pa.array(scores), pa.array(steps)], ["query", "id", "score", "steps"])

    found = rows.select("id", "vector").mapInArrow(run, "query long, id long, score double, steps long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    steps = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("steps").toPandas()["steps"]
    return int(np.ceil(np.quantile(steps, recall))) if len(steps) else 0


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty nearest rows of every embedding whose id is divisible by 20."""
    points = read_columns(spark, sf_dir, "embeddings", "vec_id", "embedding")
    return nearest(points, F.col("vec_id") % 20 == 0).withColumnRenamed("id", "vec_id")
