"""Filters, row tags and value maps."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.scalars import is_blank


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose value is exactly ''; NULL rows stay."""
    return df.where(~is_blank(column))


def flag_targets(df: DataFrame, column: str, values: Iterable[str], flag: str = "flag_target",
                 keep_only: bool = True) -> DataFrame:
    """Flag rows whose value is one of ``values`` (exact text) and optionally
    keep only those."""
    hit = F.col(column).isin(*list(values))
    out = df.withColumn(flag, F.when(hit, F.lit(1)).otherwise(F.lit(0)))
    return out.where(hit) if keep_only else out


def assign_buckets(df: DataFrame, keys: Iterable[str], n: int = 3, seed: str = "0",
                   name: str = "advisor") -> DataFrame:
    """A reproducible draw of 1..n per row from a seeded hash of its keys.

    The first 32 bits of md5(seed, keys) are uniform, so ``% n + 1`` is
    uniform up to 2**-32; the value depends only on the row, never on its
    partition, unlike ``rand(seed)``.
    """
    text = F.concat_ws("\u001f", F.lit(str(seed)),
                       *[F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys])
    draw = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return df.withColumn(name, (F.pmod(draw, F.lit(n)) + 1).cast("int"))


def remap_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace exact values of one column; everything else passes through."""
    c = F.col(column)
    expr = None
    for old, new in mapping.items():
        expr = (F.when(c == F.lit(old), F.lit(new)) if expr is None
                else expr.when(c == F.lit(old), F.lit(new)))
    if expr is None:
        return df
    return df.withColumn(column, expr.otherwise(c))
