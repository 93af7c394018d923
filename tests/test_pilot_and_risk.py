"""The pilot's control group and the risk of arrears, on rows made up here."""

from __future__ import annotations

import math
import os
import random
from collections import defaultdict
from hashlib import md5

from pyspark.sql import functions as F

from campusflow.operators.windows import number_by_digest
from campusflow.plans import arrears, pilot_control
from tests.conftest import scale_dir

PROFILE = "student_id long, course_id int, semester string, unit_name string, stage string, funding_class string, payment_status string"


def test_positions_run_on_through_a_large_group(spark):
    draw = random.Random(5)
    rows = [(draw.choice(["a", "a", "a", None]), md5(str(k % 2500).encode()).hexdigest(), k) for k in range(3000)]
    got = number_by_digest(spark.createDataFrame(rows, "g string, digest string, id int"), ["g"], "digest", ["id"]).collect()
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[1:]):
        groups[row[0]].append(row)
    assert sorted((r.position, r.id) for r in got) == sorted((n, row[2]) for rows in groups.values() for n, row in enumerate(rows, 1))


def test_controls_equal_a_plain_draw(spark):
    draw, rows = random.Random(6), []
    for student in range(400):
        for course in draw.sample(range(4), draw.choice([1, 1, 2])):
            unit = draw.choice(["P", "Q", "Q", "R", None])
            for semester in draw.sample([None, "2019.2", "2020.1"], draw.choice([1, 2])):
                rows.append((student, course, semester, unit, draw.choice("xy"), "f", draw.choice(["late", None])))
    kept = {}
    for row in sorted(rows, key=lambda r: r[2] or ""):
        kept[row[:2]] = row[3:]
    order = sorted(kept, key=lambda key: md5(f"7|{key[0]}|{key[1]}".encode()).hexdigest())
    students = {s for (s, c), row in kept.items() if row[0] == "P"}
    pilots, free = [k for k in order if kept[k][0] == "P"], defaultdict(list)
    for key in order:
        if kept[key][0] not in ("P", None) and key[0] not in students:
            free[kept[key][1:]].append(key)
    want = {(*key, *kept[key][1:], *(free[kept[key][1:]].pop(0) if free[kept[key][1:]] else (None, None))) for key in pilots}
    profile = spark.createDataFrame(rows + rows[:50], PROFILE)
    got = pilot_control.draw_controls(pilot_control.latest_semester(profile), ["P"], seed=7).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert pilot_control.draw_controls(pilot_control.latest_semester(profile.where("false"))).count() == 0


def _risks(billing, enrolments):
    return {(r.student_id, r.course_id): r.risk for r in arrears.estimate_risk(arrears.payment_histories(billing, enrolments, 7), 7).collect()}


def _tables(spark, scale):
    return [spark.read.parquet(os.path.join(scale_dir(scale), f"{name}.parquet")) for name in ("billing", "enrolments")]


def _outcomes(billing):
    rows = arrears.payment_histories(billing, billing.sparkSession.createDataFrame([], "student_id long, course_id int, term int, course_terms int, status string"), 7)
    return {(r.student_id, r.course_id, r.due_month): r.unpaid for r in rows.collect()}


def test_risks_are_as_good_as_last_months_share(spark):
    billing, enrolments = _tables(spark, "sf0.01")
    outcomes, risks = _outcomes(billing), _risks(billing, enrolments)
    assert risks.keys() == {key[:2] for key in outcomes if key[2] == 7} and len(risks) > 1000
    before = [y for key, y in outcomes.items() if key[2] == 6]
    share = sum(before) / len(before)

    def loss(risk):
        return -sum(math.log(risk(key) if outcomes[*key, 7] else 1 - risk(key)) for key in risks) / len(risks)
    assert loss(risks.get) <= 1.02 * loss(lambda key: share)


def test_risks_ignore_how_the_month_turned_out(spark):
    billing, enrolments = _tables(spark, "sf0.001")
    known = F.coalesce(F.col("due_month") < 7, F.lit(False))
    changed = billing.withColumn("pay_timing", F.when(known, F.col("pay_timing")).otherwise("Pago mes")).withColumn("paid_at", F.when(known, F.col("paid_at")))
    one, two = _risks(billing, enrolments), _risks(changed, enrolments)
    assert one.keys() == two.keys() and all(math.isclose(one[k], two[k], rel_tol=1e-9) for k in one)


def test_steady_debtors_have_the_higher_risk(spark):
    billing, enrolments = _tables(spark, "sf0.01")
    debtor = F.pmod(F.xxhash64("student_id", "course_id"), F.lit(3)) == 0
    billing = billing.withColumn("pay_timing", F.when(debtor, "Em aberto").otherwise("Pago mes"))
    outcomes, risks = _outcomes(billing), _risks(billing, enrolments)
    seen = {key[:2] for key in outcomes if key[2] < 7}
    high, low = ([risks[k] for k in risks if k in seen and outcomes[*k, 7] == y] for y in (1, 0))
    assert high and low and sum(a > b for a in high for b in low) >= 0.99 * len(high) * len(low)


def test_risks_without_history_or_with_one_outcome(spark):
    billing, enrolments = _tables(spark, "sf0.001")
    assert set(_risks(billing.where("due_month = 7"), enrolments).values()) == {0.5}
    assert all(0 < r < 0.1 for r in _risks(billing.withColumn("pay_timing", F.lit("Isento")), enrolments).values())
    assert all(0.9 < r < 1 for r in _risks(billing.withColumn("pay_timing", F.lit(None).cast("string")), enrolments.where("false")).values())
    assert _risks(billing.where("false"), enrolments) == {}
