"""Grouped measures and column profiles.

Every aggregate here is made of built-in functions that Spark splits into a
partial (map-side) and a final step, so a key holding a large share of the
rows is reduced before the shuffle. Grouping keys follow SQL: rows with a
NULL key are dropped by the callers that need it, never silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from campusflow.functions.scalars import safe_ratio


def sum_per_distinct(df: DataFrame, keys: Sequence[str], value: str, period: str,
                     sum_name: str = "value_sum", count_name: str = "period_count") -> DataFrame:
    """Sum of ``value`` over all rows and the number of distinct non-NULL
    ``period`` values, per key."""
    return df.groupBy(*keys).agg(F.sum(value).alias(sum_name),
                                 F.count_distinct(F.col(period)).alias(count_name))


def category_count(column: str, value: str, counted: str) -> Column:
    """Rows whose ``column`` equals ``value`` with a non-NULL ``counted``."""
    return F.count(F.when(F.col(column) == F.lit(value), F.col(counted)))


def group_measures(counted: str = "student_id", mean_of: str = "avg_ticket",
                   per_row: str = "call_count") -> list[Column]:
    """Rows with a non-NULL ``counted`` id (rows, not distinct people), the
    mean of ``mean_of`` (NULLs skipped) and ``per_row`` summed (0 when all
    NULL) per counted row."""
    return [F.count(counted).alias("student_count"), F.avg(mean_of).alias(mean_of),
            safe_ratio(F.coalesce(F.sum(per_row), F.lit(0)), F.count(counted))
            .alias("call_rate")]


def category_counts(column: str, values: dict[str, str], counted: str = "student_id",
                    prefix: str = "n_") -> list[Column]:
    """One count per category value (0 when absent); ``values`` maps each
    value to its output name."""
    return [category_count(column, value, counted).cast("bigint").alias(f"{prefix}{name}")
            for value, name in values.items()]


def category_shares(column: str, values: dict[str, str], counted: str = "student_id",
                    prefix: str = "share_") -> list[Column]:
    """Each category count over the counted rows, as a 0-1 fraction."""
    return [safe_ratio(category_count(column, value, counted), F.count(counted))
            .alias(f"{prefix}{name}") for value, name in values.items()]


def ratio_of_sums(num: str, den: str) -> Column:
    return safe_ratio(F.sum(num), F.sum(den))


# ---------------------------------------------------------------------------
# Column profiles

def _numeric_columns(df: DataFrame, cols: Sequence[str] | None) -> list[str]:
    if cols is not None:
        return list(cols)
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
               T.DoubleType, T.DecimalType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric)]


def _present(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


PROFILE_SCHEMA = ("column_name string, column_type string, count bigint, mean double, "
                  "std double, min double, q25 double, q50 double, q75 double, max double")


def _moments(df: DataFrame, cols: Sequence[str], extra=None) -> dict:
    aggs = []
    for i, c in enumerate(cols):
        x = _present(c)
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                 F.max(x).alias(f"max{i}")]
        if extra:
            aggs.append(extra(x).alias(f"q{i}"))
    return df.agg(*aggs).first().asDict()


def profile_approx(df: DataFrame, cols: Sequence[str] | None = None,
                   accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample deviation, min, approximate quartiles and max of
    each numeric column, in one pass. Quartile ranks are within n/accuracy
    of the exact ones; memory is bounded by ``accuracy`` per column."""
    cols = _numeric_columns(df, cols)
    aggs = []
    for i, c in enumerate(cols):
        x = _present(c)
        aggs.append(F.struct(
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("column_type"),
            F.count(x).cast("bigint").alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q"),
            F.max(x).alias("max")).alias(f"c{i}"))
    row = df.agg(*aggs)
    stacked = row.select(F.explode(F.array(*[F.col(f"c{i}") for i in range(len(cols))]))
                         .alias("p"))
    return stacked.select(
        "p.column_name", "p.column_type", "p.count", "p.mean", "p.std", "p.min",
        F.col("p.q")[0].alias("q25"), F.col("p.q")[1].alias("q50"),
        F.col("p.q")[2].alias("q75"), "p.max")


def kth_smallest(values: DataFrame, column: str, ranks: Sequence[int], total: int,
                 collect_limit: int = 200_000, grid: int = 128,
                 accuracy: int = 10_000) -> dict[int, float]:
    """Exact order statistics (0-based ranks) of a non-NULL column.

    A distributed selection: each round splits the current value window into
    about ``grid`` buckets at approximate quantiles, counts the rows per
    bucket on the executors, and narrows every wanted rank to its bucket.
    Only bucket counts reach the driver until a window holds at most
    ``collect_limit`` rows (1.6 MB of doubles), whose values are then taken
    in order. A bucket holds at most n/grid + 2n/accuracy rows, under 1% of
    its window, so a billion values take three rounds. Ties are handled: a
    window holding one distinct value resolves at once.
    """
    x = F.col(column)
    out: dict[int, float] = {}
    # (ranks, lower bound exclusive, upper bound inclusive, rows <= lower, rows in window)
    pending = [(sorted(set(ranks)), None, None, 0, total)]
    while pending:
        wanted, lo, hi, base, size = pending.pop()
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x > F.lit(lo))
        if hi is not None:
            cond = cond & (x <= F.lit(hi))
        window = values.where(cond)
        if size <= collect_limit:
            # The window is bounded: number its values in order in one task
            # and bring back only the wanted positions.
            order = Window.orderBy(x)
            picks = (window.select(x.alias("v"), F.row_number().over(order).alias("pos"))
                     .where(F.col("pos").isin([r - base + 1 for r in wanted])).collect())
            found = {row["pos"]: row["v"] for row in picks}
            for r in wanted:
                out[r] = found[r - base + 1]
            continue
        probs = [i / grid for i in range(1, grid)]
        stats = window.agg(F.min(x).alias("lo"), F.max(x).alias("hi"),
                           F.percentile_approx(x, probs, accuracy).alias("q")).first()
        if stats["lo"] == stats["hi"]:
            for r in wanted:
                out[r] = stats["lo"]
            continue
        cuts = sorted({stats["lo"], *[q for q in stats["q"] if q < stats["hi"]]})
        bucket = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c < x))
        counts = dict(window.groupBy(bucket.alias("b")).count().collect())
        below = base
        bounds = [lo, *cuts, hi]
        for b in range(len(cuts) + 1):
            cnt = counts.get(b, 0)
            hits = [r for r in wanted if below <= r < below + cnt]
            if hits:
                pending.append((hits, bounds[b], bounds[b + 1], below, cnt))
            below += cnt
    return out


def profile(df: DataFrame, cols: Sequence[str] | None = None,
            collect_limit: int = 200_000) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric
    column. Quartiles interpolate linearly at 0-based position (n - 1)p of
    the sorted non-missing values; NaN counts as missing."""
    spark = df.sparkSession
    cols = _numeric_columns(df, cols)
    moments = _moments(df, cols)
    rows = []
    for i, c in enumerate(cols):
        n = moments[f"n{i}"]
        quart = [None, None, None]
        if n:
            values = df.select(_present(c).alias("x")).where(F.col("x").isNotNull())
            positions = [(n - 1) * p for p in (0.25, 0.5, 0.75)]
            ranks = {int(pos) for pos in positions} | {min(int(pos) + 1, n - 1)
                                                       for pos in positions}
            if n > collect_limit:
                # Several passes follow; keep the one column at hand (spilling
                # to disk if needed). Losing it only means recomputing it.
                values = values.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                kth = kth_smallest(values, "x", sorted(ranks), n, collect_limit)
            finally:
                values.unpersist()
            for j, pos in enumerate(positions):
                k = int(pos)
                frac = pos - k
                a, b = kth[k], kth[min(k + 1, n - 1)]
                quart[j] = a + (b - a) * frac if frac else a
        rows.append((c, df.schema[c].dataType.simpleString(), n, moments[f"mean{i}"],
                     moments[f"std{i}"], moments[f"min{i}"], *quart, moments[f"max{i}"]))
    return spark.createDataFrame(rows, PROFILE_SCHEMA)
