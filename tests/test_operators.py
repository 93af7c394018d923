"""Operators checked against brute force on rows built here."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from campusflow.operators.aggregates import kth_smallest, profile, profile_approx
from campusflow.operators.joins import anti_join, flag_matches, join_indicator, join_matched
from campusflow.operators.relational import assign_buckets, remap_values
from campusflow.operators.windows import keep_unique_keys, rank_average


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double")


@pytest.mark.parametrize("seed", [1, 2])
def test_kth_smallest_multi_round_matches_sort(spark, seed):
    rng = random.Random(seed)
    # heavy ties, a lone outlier and negative values force several rounds
    values = ([rng.choice([1.0, 2.0, 2.0, 3.5]) for _ in range(1500)]
              + [rng.uniform(-1e6, 1e6) for _ in range(1500)] + [1e300])
    ranks = [0, 1, 17, 1499, 1500, 2999, len(values) - 1]
    got = kth_smallest(_values(spark, values), "x", ranks, len(values), collect_limit=40,
                       grid=8, accuracy=100)
    ordered = sorted(values)
    assert got == {r: ordered[r] for r in ranks}


def test_profile_interpolates_and_skips_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (10, float("nan")),
                                (None, 10.0)], "a bigint, b double")
    rows = {r.column_name: r for r in profile(df, ["a", "b"], collect_limit=2).collect()}
    a, b = rows["a"], rows["b"]
    assert (a.column_type, a["count"], a.min, a.max) == ("bigint", 4, 1.0, 10.0)
    assert (a.q25, a.q50, a.q75) == tuple(np.quantile([1, 2, 3, 10], [0.25, 0.5, 0.75]))
    assert b["count"] == 4 and b.q50 == 2.5 and b.std == pytest.approx(np.std([1, 2, 3, 10],
                                                                            ddof=1))


def test_profile_of_one_value_has_no_deviation(spark):
    row = profile(spark.createDataFrame([(5.0,)], "x double")).first()
    assert row["count"] == 1 and row.std is None and row.q25 == row.q75 == 5.0


def test_profile_approx_quartiles_within_rank_tolerance(spark):
    values = [float(v) for v in np.random.default_rng(3).normal(size=4000)]
    row = profile_approx(_values(spark, values)).first()
    ordered = sorted(values)
    n = len(values)
    for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        pos = ordered.index(q) + 1
        assert abs(pos - ((n - 1) * p + 1)) <= -(-n // 100)


def test_average_rank_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 9.0), (1, 9.0), (1, 3.0), (2, None), (2, 4.0)],
                               "k int, v double")
    got = sorted((r.k, r.v, r.rank) for r in rank_average(df, ["k"], "v").collect()
                 if r.v is not None)
    assert got == [(1, 3.0, 3.0), (1, 9.0, 1.5), (1, 9.0, 1.5), (2, 4.0, 1.0)]
    assert [r.rank for r in rank_average(df, ["k"], "v").where("v IS NULL").collect()] == [None]


def test_keep_unique_keys_drops_repeated_and_whole_copies(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "d")],
                               "k int, v string")
    assert [tuple(r) for r in keep_unique_keys(df, ["k"]).collect()] == [(2, "b")]


def test_buckets_do_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") % 7).alias("b"))
    one = {(r.a, r.advisor) for r in assign_buckets(df.coalesce(1), ["a", "b"], 3, "s")
           .collect()}
    many = {(r.a, r.advisor) for r in assign_buckets(df.repartition(13), ["a", "b"], 3, "s")
            .collect()}
    assert one == many
    counts = np.bincount([v for _, v in one])[1:]
    assert len(counts) == 3 and counts.min() > 550


def test_join_indicator_tags_partition_rows_and_match_nulls(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "k string, l int")
    right = spark.createDataFrame([("a", 10), (None, 20), ("c", 30)], "k string, r int")
    tags = {(r.l, r.r, r.tag) for r in join_indicator(left, right, "k").collect()}
    assert tags == {(1, 10, "both"), (2, 20, "both"), (3, None, "left_only"),
                    (None, 30, "right_only")}
    assert anti_join(left, right, "k").select("l").collect()[0].l == 3
    assert {r.l for r in anti_join(left, right, "k", null_safe=False).collect()} == {2, 3}
    assert join_matched(left, right, "k").count() == 2


def test_remap_is_exact(spark):
    df = spark.createDataFrame([("ENFERMAGEM",), ("ENFERMAGEM ",), ("Enfermagem",), (None,)],
                               "c string")
    got = [r.c for r in remap_values(df, "c", {"ENFERMAGEM": " de ENGERMAGEM"}).collect()]
    assert got == [" de ENGERMAGEM", "ENFERMAGEM ", "Enfermagem", None]


def test_flag_matches_keeps_each_row_once_and_matches_nulls(spark):
    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None)], "id int, k string")
    right = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "k string")
    got = {(r.id, r.hit) for r in flag_matches(left, right, "k", flag="hit").collect()}
    assert got == {(1, True), (2, True), (3, False), (4, True)}
    no_nulls = right.where("k IS NOT NULL")
    got = {(r.id, r.hit) for r in flag_matches(left, no_nulls, "k", flag="hit").collect()}
    assert got == {(1, True), (2, False), (3, False), (4, False)}


@pytest.mark.parametrize("null_safe", [True, False])
def test_salted_pairs_equal_a_plain_join(spark, null_safe):
    from collections import Counter

    from campusflow.operators.joins import skew_safe_pairs
    rng = random.Random(5)
    left = spark.createDataFrame([(rng.choice([None, "", "a", "b", "c"]), i) for i in range(1500)],
                                 "k string, li int")
    right = spark.createDataFrame([(rng.choice([None, "", "a", "e"]), i) for i in range(300)],
                                  "rk string, ri int")
    cond = left.k.eqNullSafe(right.rk) if null_safe else left.k == right.rk
    want = Counter(tuple(r) for r in left.join(right, cond).collect())
    for hot in (0, 50, 10**9):
        got = skew_safe_pairs(left, right, "k", "rk", null_safe=null_safe, hot_rows=hot,
                              buckets=5)
        assert Counter(tuple(r) for r in got.collect()) == want
    got = skew_safe_pairs(left, right, "k", "rk", null_safe=null_safe, buckets=2, task_pairs=1000)
    assert Counter(tuple(r) for r in got.collect()) == want
    with pytest.raises(ValueError):
        skew_safe_pairs(left, left, "k", "k")


def test_salted_full_outer_equals_a_plain_full_join(spark):
    from collections import Counter

    from campusflow.operators.joins import skew_safe_pairs
    rng = random.Random(9)
    left = spark.createDataFrame([(rng.choice([None, "a", "b", "z"]), i) for i in range(800)],
                                 "k string, li int")
    right = spark.createDataFrame([(rng.choice([None, "a", "c", "y"]), i) for i in range(200)],
                                  "rk string, ri int")
    want = Counter(tuple(r) for r in left.join(right, left.k.eqNullSafe(right.rk), "full")
                   .collect())
    for hot in (0, 40, 10**9):
        got = skew_safe_pairs(left, right, "k", "rk", hot_rows=hot, buckets=4, how="full")
        assert Counter(tuple(r) for r in got.collect()) == want


def test_existence_joins_spread_a_frequent_key(spark):
    """Keys frequent on one side, on both, or NULL and '', in whole-row copies."""
    rows = [(k % 13, key) for k in range(300) for key in ("", None, "both", "left only")[:k % 5]] + [(k, f"rare {k}") for k in range(40)]
    left = spark.createDataFrame(rows, "id int, key string")
    right = spark.createDataFrame([("",)] * 50 + [("both",)] * 50 + [("right only",)] * 50 + [(f"rare {k}",) for k in range(0, 40, 2)], "other string")
    for null_on_right in (False, True):
        keys = right.union(spark.createDataFrame([(None,)] * 9, "other string")) if null_on_right else right
        held = {r.other for r in keys.collect()}
        for null_safe in (True, False):
            got = flag_matches(left, keys, "key", "other", null_safe=null_safe)
            want = [(i, k, k in held and (null_safe or k is not None)) for i, k in rows]
            assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
            kept = anti_join(left, keys, "key", "other", null_safe)
            assert sorted(map(tuple, kept.collect()), key=repr) == sorted([(i, k) for i, k, hit in want if not hit], key=repr)

    # No reducer of the join gets more than its share of a key that half the rows hold.
    hot = spark.range(8000).select("id", F.when(F.col("id") % 2 == 0, "").otherwise(F.col("id").cast("string")).alias("key"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sizes = flag_matches(hot, hot.select(F.col("key").alias("other")), "key", "other") \
            .groupBy(F.spark_partition_id().alias("task")).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(r["count"] for r in sizes) < 1.5 * 8000 / len(sizes)
