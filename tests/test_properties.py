"""Rules checked against brute force in plain Python over many random rows
at once (one DataFrame per property)."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

from pyspark.sql import functions as F

from campusflow.functions import rules
from campusflow.operators.relational import assign_buckets
from campusflow.operators.windows import keep_strict_top, rank_average


def _stage(term, terms):
    if term is None or terms is None:
        return "VETERANO"
    if terms == 0:
        return "FORMADO" if term > 0 else "CALOURO" if term < 0 else "VETERANO"
    r = Fraction(term, terms)
    if r <= Fraction(1, 5):
        return "CALOURO"
    if Fraction(4, 5) <= r <= 1:
        return "FORMANDO"
    if r > 1:
        return "FORMADO"
    return "VETERANO"


def test_course_stage_matches_exact_fractions(spark):
    rng = random.Random(7)
    pick = lambda: rng.choice([None, 0, *range(-12, 25)])
    rows = [(pick(), pick()) for _ in range(3000)]
    df = spark.createDataFrame(rows, "term int, course_terms int")
    got = [(r.term, r.course_terms, r.stage) for r in
           df.select("term", "course_terms", rules.course_stage().alias("stage")).collect()]
    assert all(stage == _stage(t, n) for t, n, stage in got)


def test_average_rank_and_strict_top_match_counting(spark):
    rng = random.Random(11)
    rows = [(g, float(rng.choice([0, 100, 250, 250.5, 900]))) for g in range(400)
            for _ in range(rng.randint(1, 5))]
    df = spark.createDataFrame(rows, "g int, v double")
    by_group = {}
    for g, v in rows:
        by_group.setdefault(g, []).append(v)
    for r in rank_average(df, ["g"], "v").collect():
        vals = by_group[r.g]
        greater = sum(x > r.v for x in vals)
        ties = sum(x == r.v for x in vals) - 1
        assert r.rank == 1 + greater + ties / 2
    kept = {r.g: r.v for r in keep_strict_top(df, ["g"], "v").collect()}
    for g, vals in by_group.items():
        top = max(vals)
        assert kept.get(g) == (top if vals.count(top) == 1 else None)


def test_advisor_draw_is_the_seeded_md5_rule(spark):
    df = spark.range(500).select(F.col("id").alias("a"), (F.col("id") * 7).cast("string")
                                 .alias("b"))
    got = {(r.a, r.advisor) for r in assign_buckets(df, ["a", "b"], 3, "s1").collect()}
    for a, advisor in got:
        text = "\u001f".join(["s1", str(a), str(a * 7)])
        draw = int(hashlib.md5(text.encode()).hexdigest()[:8], 16)
        assert advisor == draw % 3 + 1


def test_change_sets_match_brute_force_on_random_keys(spark):
    import datetime as dt

    from campusflow.plans import reconciliation as R
    from campusflow.sources.schemas import GRADUATES, REGISTRY

    rng = random.Random(3)
    keys = [None, "", "a", "b", "c"]
    t0 = dt.datetime(2020, 1, 1)
    # Made-up graduates, registry rows and remote records over a tiny key domain.
    grads = [(i, rng.choice(keys), "N", rng.choice(keys), 1, "C", "U", None, None, None, None,
              None, rng.choice([None, "S", ""]), None, "EAD", None, None, 0, "p", t0,
              rng.choice(keys)) for i in range(60)]
    registry = [(rng.choice(keys), 1, "N", rng.choice(keys), 1, "C", "EAD", "k", 0, t0)
                for _ in range(25)]
    snap_rows = [(f"r{i}", rng.choice(keys), rng.choice(keys), rng.choice([None, "", "2020-07-01"]),
                  t0, None, None, None) for i in range(30)]
    g = R.conform_graduates([spark.createDataFrame(grads, GRADUATES)])
    reg = spark.createDataFrame(registry, REGISTRY)
    snap = spark.createDataFrame(snap_rows, "record_id string, remote_key string, tax_id string, "
                                 "ceremony_date string, created_at timestamp_ntz, "
                                 "course_code string, course_name string, hub string")
    conformed = [tuple(r) for r in g.collect()]
    reg_nos = {r[0] for r in registry}
    new = [r for r in conformed if r[1] not in reg_nos and r[12] is not None]
    assert sorted(map(str, (tuple(r) for r in R.new_registration_rows(g, reg).collect()))) == \
        sorted(map(str, new))
    remote_keys = {r[1] for r in snap_rows}
    imports = sorted(str((r[20], r[3], r[14])) for r in new if r[20] not in remote_keys)
    assert sorted(str(tuple(r)) for r in R.remote_import_rows(
        R.new_registration_rows(g, reg), snap).collect()) == imports
    grad_keys = {r[20] for r in conformed}
    deletes = sorted(r[0] for r in snap_rows if r[1] not in grad_keys and r[3] == "")
    assert sorted(r.record_id for r in R.remote_delete_rows(g, snap).collect()) == deletes
    pairs = sorted(str((a[0], a[3], b[0], b[3])) for a in registry for b in snap_rows
                   if a[3] == b[2] and b[3] != "")
    assert sorted(str((r.reg_no, r.tax_id, r.record_id, r.ceremony_date))
                  for r in R.activation_pairs(reg, snap).collect()) == pairs
    assert R.count_activation_pairs(reg, snap).first().row_count == len(pairs)
