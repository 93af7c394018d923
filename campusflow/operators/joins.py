"""Equi-joins with explicit NULL semantics and join indicators.

Every join here is an equi-join, so Spark picks a broadcast hash join when
one side's measured size is under ``spark.sql.autoBroadcastJoinThreshold``
(adaptive execution re-checks this at runtime) and a sort-merge join
otherwise. The only explicit broadcast is of frequent keys, which are fewer
than the shuffle partitions (``flag_matches``).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pairs(left_on, right_on):
    left_on = [left_on] if isinstance(left_on, str) else list(left_on)
    right_on = left_on if right_on is None else (
        [right_on] if isinstance(right_on, str) else list(right_on))
    if len(left_on) != len(right_on):
        raise ValueError("key lists differ in length")
    return left_on, right_on


def key_condition(left: DataFrame, right: DataFrame, left_on, right_on=None,
                  null_safe: bool = False) -> Column:
    """AND of key equalities; ``null_safe`` makes NULL match NULL (still an
    equi-join for the planner)."""
    lk, rk = _pairs(left_on, right_on)
    cond = None
    for a, b in zip(lk, rk):
        eq = left[a].eqNullSafe(right[b]) if null_safe else left[a] == right[b]
        cond = eq if cond is None else cond & eq
    return cond


def left_join_named(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left join on differently named keys (exact match; NULL never matches).

    A left row with a NULL key cannot match, so it bypasses the join and
    gets NULL right columns directly: however many such rows there are, they
    are never shuffled together into the NULL key's partition.
    """
    keyed = left.where(F.col(left_on).isNotNull())
    joined = keyed.join(right, keyed[left_on] == right[right_on], "left")
    if right_on != left_on:
        joined = joined.drop(right[right_on])
    return joined.unionByName(left.where(F.col(left_on).isNull()), allowMissingColumns=True)


def flag_matches(left: DataFrame, right: DataFrame, left_on, right_on=None,
                 flag: str = "matched", null_safe: bool = True) -> DataFrame:
    """Every left row once, with a boolean ``flag``: whether some right row has
    an equal key. NULL matches NULL unless ``null_safe`` is off.

    The right side is reduced to distinct keys, so no left row is repeated. On
    the left a single key (``''``, NULL, a placeholder) may hold a large part
    of the rows. A key is frequent if it holds more than one shuffle partition's
    share of them. There are fewer such keys than partitions, so they are looked
    up once and broadcast with their answer. Their rows then spread over all
    partitions instead of meeting in one.
    """
    lk, rk = _pairs(left_on, right_on)
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def place(names: Sequence[str]) -> Column:
        return F.xxhash64(*[F.col(c).cast("string") for c in names])

    right_keys = right.select([F.col(c).alias(f"__r{i}") for i, c in enumerate(rk)]).distinct()
    right_keys = right_keys.withColumns({"__found": F.lit(True), "__place": place(right_keys.columns)})

    def equal(names: Sequence[str], mark: str, safe: bool = null_safe) -> Column:
        pairs = [(F.col(a), F.col(f"{mark}{i}")) for i, a in enumerate(names)]
        return reduce(Column.__and__, [a.eqNullSafe(b) if safe else a == b for a, b in pairs])

    counts = left.groupBy([F.col(c).alias(f"__h{i}") for i, c in enumerate(lk)]).agg(F.count(F.lit(1)).alias("__n"))
    frequent = counts.where(F.col("__n") * partitions > counts.agg(F.sum("__n")).scalar()).drop("__n")
    frequent = frequent.join(right_keys, equal(frequent.columns, "__r"), "left") \
                       .select(*frequent.columns, F.coalesce("__found", F.lit(False)).alias("__hit"))
    known = left.join(F.broadcast(frequent), equal(lk, "__h", safe=True), "left")
    # Rows with an answer go anywhere; the others meet their key.
    known = known.select(*left.columns, "__hit", F.when(F.col("__hit").isNull(), place(lk)).otherwise(place(left.columns)).alias("__at"))
    joined = known.join(right_keys, equal(lk, "__r") & (F.col("__at") == F.col("__place")), "left")
    return joined.select(*left.columns, F.coalesce("__hit", "__found", F.lit(False)).alias(flag))


def anti_join(left: DataFrame, right: DataFrame, left_on, right_on=None,
              null_safe: bool = True) -> DataFrame:
    """Left rows with no right row of equal key, however many share one."""
    flagged = flag_matches(left, right, left_on, right_on, "__matched", null_safe)
    return flagged.where(~F.col("__matched")).drop("__matched")


def anti_join_new(src: DataFrame, dst: DataFrame, on, dst_on=None,
                  null_safe: bool = True) -> DataFrame:
    """Source rows whose key the destination lacks (NULL equals NULL)."""
    return anti_join(src, dst, on, dst_on, null_safe)


def anti_join_orphans(src: DataFrame, dst: DataFrame, on, dst_on=None,
                      null_safe: bool = True) -> DataFrame:
    """Destination rows whose key no source row holds."""
    lk, rk = _pairs(on, dst_on)
    return anti_join(dst, src, rk, lk, null_safe)


def join_matched(left: DataFrame, right: DataFrame, left_on, right_on=None,
                 null_safe: bool = True) -> DataFrame:
    """Inner join; repeated keys on either side multiply."""
    lk, rk = _pairs(left_on, right_on)
    return left.join(right, key_condition(left, right, lk, rk, null_safe), "inner")


# A key held by more rows than this on either side, or giving more pairs than
# this many a task, is joined salted.
HOT_KEY_ROWS = 100_000
TASK_PAIRS = 10_000_000
SALT_BUCKETS = 64


def skew_safe_pairs(left: DataFrame, right: DataFrame, left_on: str, right_on: str,
                    null_safe: bool = True, hot_rows: int = HOT_KEY_ROWS,
                    buckets: int = SALT_BUCKETS, how: str = "inner",
                    task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Inner join emitting every pair of equal keys, with hot keys salted.

    Keys held by more than ``hot_rows`` rows on either side, or giving more
    than ``task_pairs`` pairs, are found with one aggregate per side. Cold
    keys join as usual. For a hot key, the side with more rows for it is
    spread over salt values by a hash of the row, and the other side's rows
    of that key are repeated once per salt. There are ``buckets`` salts, or
    one per ``task_pairs`` pairs if that is more. The output is the same multiset of rows as a plain join. With
    ``how="full"`` unmatched rows of either side are kept as in a full
    outer join (a hot key found on one side only passes through unpaired).
    The two sides must not share column names.
    """
    if set(left.columns) & set(right.columns):
        raise ValueError("the two sides share column names")

    def key_eq(a, b):
        return a.eqNullSafe(b) if null_safe else a == b

    lcount = left.groupBy(F.col(left_on).alias("__lk")).agg(F.count(F.lit(1)).alias("__ln"))
    rcount = right.groupBy(F.col(right_on).alias("__rk")).agg(F.count(F.lit(1)).alias("__rn"))
    counts = lcount.join(rcount, key_eq(lcount["__lk"], rcount["__rk"]), "full")
    ln, rn = F.coalesce("__ln", F.lit(0)), F.coalesce("__rn", F.lit(0))
    pairs = ln.cast("double") * rn
    hot = counts.where((ln > hot_rows) | (rn > hot_rows) | (pairs > task_pairs)).select(
        F.coalesce("__lk", "__rk").alias("__k"), (ln >= rn).alias("__spread_left"),
        ((ln > 0) & (rn > 0)).alias("__both"),
        F.greatest(F.lit(buckets), F.ceil(pairs / task_pairs)).cast("int").alias("__salts"))
    everything = F.sequence(F.lit(0), F.col("__salts") - 1)

    def salted(df, on, spread_when):
        tagged = df.join(hot, key_eq(df[on], hot["__k"]), "left").drop("__k")
        cold = tagged.where(F.col("__spread_left").isNull()).drop("__spread_left", "__both", "__salts")
        own = F.array(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("__salts")).cast("int"))
        hot_part = tagged.where(F.col("__spread_left").isNotNull())
        paired = (hot_part.where("__both")
                  .withColumn("__salt", F.explode(F.when(spread_when, own)
                                                   .otherwise(everything)))
                  .drop("__spread_left", "__both", "__salts"))
        alone = hot_part.where(~F.col("__both")).drop("__spread_left", "__both", "__salts")
        return cold, paired, alone

    l_cold, l_hot, l_alone = salted(left, left_on, F.col("__spread_left"))
    r_cold, r_hot, r_alone = salted(right, right_on, ~F.col("__spread_left"))
    cols = [*left.columns, *right.columns]
    kind = "full" if how == "full" else "inner"
    cold = l_cold.join(r_cold, key_eq(l_cold[left_on], r_cold[right_on]), kind)
    r_hot = r_hot.withColumnRenamed("__salt", "__rsalt")
    warm = l_hot.join(r_hot, key_eq(l_hot[left_on], r_hot[right_on])
                      & (l_hot["__salt"] == r_hot["__rsalt"]), "inner")
    out = cold.select(*cols).unionByName(warm.select(*cols))
    if kind == "full":
        out = (out.unionByName(l_alone, allowMissingColumns=True)
                  .unionByName(r_alone, allowMissingColumns=True))
    return out


def join_indicator(left: DataFrame, right: DataFrame, left_on, right_on=None,
                   how: str = "full", null_safe: bool = True,
                   tag: str = "tag") -> DataFrame:
    """Left or full outer join tagging each row 'left_only', 'right_only' or
    'both'. The tag comes from marker columns, never from the keys, so NULL
    keys are tagged correctly."""
    lk, rk = _pairs(left_on, right_on)
    lm, rm = "__in_left", "__in_right"
    l2 = left.withColumn(lm, F.lit(True))
    r2 = right.withColumn(rm, F.lit(True))
    if how == "full" and len(lk) == 1 and not set(l2.columns) & set(r2.columns):
        # A key shared by many rows on both sides (a NULL key) is salted.
        joined = skew_safe_pairs(l2, r2, lk[0], rk[0], null_safe, how="full")
    else:
        joined = l2.join(r2, key_condition(l2, r2, lk, rk, null_safe), how)
    label = (F.when(F.col(lm).isNotNull() & F.col(rm).isNotNull(), F.lit("both"))
              .when(F.col(lm).isNotNull(), F.lit("left_only"))
              .otherwise(F.lit("right_only")))
    return joined.withColumn(tag, label).drop(lm, rm)
