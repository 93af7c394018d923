"""Ranking within groups.

Groups here are small by construction (funding types of one enrolment), so
window functions are the natural plan; where a group can be arbitrarily
large the operator aggregates instead (``keep_unique_keys``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_average(df: DataFrame, keys: Sequence[str], order: str, name: str = "rank",
                 descending: bool = True) -> DataFrame:
    """Rank within ``keys`` with ties sharing the mean of their positions.

    rank = 1 + (rows strictly ahead) + (other rows tied) / 2, i.e. the
    competition rank plus half of the extra peers. One sort serves both
    windows, since the peer frame is a range frame over the same order.
    A NULL order value gets a NULL rank.
    """
    o = F.col(order).desc_nulls_last() if descending else F.col(order).asc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(o)
    peers = F.count(F.lit(1)).over(w.rangeBetween(Window.currentRow, Window.currentRow))
    value = F.rank().over(w).cast("double") + (peers.cast("double") - 1.0) / 2.0
    return df.withColumn(name, F.when(F.col(order).isNotNull(), value))


def keep_strict_top(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row holding the strictly highest value of each group; a group
    whose highest value is shared keeps nothing."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    peers = F.count(F.lit(1)).over(w.rangeBetween(Window.currentRow, Window.currentRow))
    return (df.withColumn("__rank", F.rank().over(w)).withColumn("__peers", peers)
              .where((F.col("__rank") == 1) & (F.col("__peers") == 1)
                     & F.col(order).isNotNull())
              .drop("__rank", "__peers"))


def keep_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key occurs exactly once.

    Written as an aggregate rather than a window: partial aggregation
    collapses a hot key on the map side, so a key holding a large share of
    the rows never lands whole in one task.
    """
    others = [c for c in df.columns if c not in keys]
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"),
                                F.first(F.struct(*others)).alias("__row"))
    return agg.where(F.col("__n") == 1).select(*keys, "__row.*").select(df.columns)


def number_by_digest(df: DataFrame, keys: Sequence[str], digest: str, ties: Sequence[str] = (),
                     name: str = "position") -> DataFrame:
    """Number the rows of each group from 1, in order of a hexadecimal digest
    and then of ``ties``. NULL keys form a group.

    Digests spread evenly, so their first four digits split a group of any
    size into up to 65,536 parts. Each part is numbered on its own and
    continues where the parts before it end. ``df`` is read twice.
    """
    part = F.substring(digest, 1, 4)
    sizes = df.groupBy(*keys, part.alias("__part")).agg(F.count(F.lit(1)).alias("__size"))
    before = Window.partitionBy(*keys).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__part").alias("__of"),
                           F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__before"))
    within = Window.partitionBy(*keys, "__part").orderBy(digest, *ties)
    numbered = df.withColumn("__part", part).withColumn("__row", F.row_number().over(within))
    same = F.col("__part") == F.col("__of")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"__{k}"))
    return numbered.join(offsets, same).select(*df.columns, (F.col("__before") + F.col("__row")).alias(name))
