"""Hand-built edge cases for the business rules and the student reports."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from campusflow.functions import rules
from campusflow.plans import analytics as A
from campusflow.sources.schemas import BILLING, ENGAGEMENT, ENROLMENTS, SCHOLARSHIPS


def _billing(spark, rows):
    full = []
    for i, (sid, cid, funding, cash, ledger, timing, month, amount) in enumerate(rows):
        full.append((i, sid, cid, funding, cash, ledger, timing, month, None,
                     None if amount is None else Decimal(str(amount)), None))
    return spark.createDataFrame(full, BILLING)


def test_course_stage_bounds(spark):
    cases = [(2, 10, "CALOURO"), (3, 10, "VETERANO"), (8, 10, "FORMANDO"),
             (10, 10, "FORMANDO"), (11, 10, "FORMADO"), (3, None, "VETERANO"),
             (None, 10, "VETERANO"), (0, 0, "VETERANO"), (3, 0, "FORMADO"),
             (-1, 0, "CALOURO"), (1, 5, "CALOURO"), (4, 5, "FORMANDO"), (2, -10, "CALOURO")]
    df = spark.createDataFrame([(t, n) for t, n, _ in cases], "term int, course_terms int")
    got = [r[0] for r in df.select(rules.course_stage()).collect()]
    assert got == [s for _, _, s in cases]


def test_scholarship_status_stacks_grants_and_handles_missing_month(spark):
    rows = [("2020.1", 1, 10, 1, Decimal("50"), "a"), ("2020.1", 1, 10, 1, Decimal("50"), "a"),
            ("2020.1", 1, 10, 2, Decimal("100"), "b"),
            ("2020.1", 2, 10, None, Decimal("50"), "c"),
            ("2020.1", 3, 10, None, Decimal("0"), "c"),
            ("2020.1", 4, 10, 3, Decimal("99.99"), "d")]
    out = {r.student_id: r for r in A.summarise_scholarships(
        spark.createDataFrame(rows, SCHOLARSHIPS)).collect()}
    assert out[1].scholarship_pct == 100.0 and out[1].scholarship_status == "100%Bolsista"
    assert out[2].scholarship_pct is None and out[2].scholarship_status == "100%Bolsista"
    assert out[3].scholarship_pct is None and out[3].scholarship_status == "Pagante"
    assert out[4].scholarship_status == "Pagante"


def test_instalment_flags_validity_and_variants(spark):
    decomposed = "NA\u0303O"  # N, A, combining tilde, O
    rows = [(1, 1, "F", "NÃO", "OUTRA", "Pago mes", 7, 100),
            (1, 1, "F", "NÃO", "CONVMENS", "Pago mes", 7, 100),
            (1, 1, "F", "NAO", "OUTRA", "Pago mes", 7, 100),
            (1, 1, "F", decomposed, "OUTRA", "pago mes", 7, 100),
            (1, 1, "F", None, "OUTRA", None, 7, None)]
    got = [(r.valid, r.paid, r.unpaid, r.clean_amount) for r in
           A.instalment_flag_table(_billing(spark, rows)).orderBy("instalment_id").collect()]
    assert got == [(0, 0, 0, Decimal("0.00")), (1, 1, 0, Decimal("100.00")),
                   (1, 1, 0, Decimal("100.00")), (1, 0, 1, Decimal("100.00")),
                   (1, 0, 1, None)]


def test_billing_summary_no_valid_instalment_and_null_funding(spark):
    rows = [(1, 1, "FIES", "NÃO", "OUTRA", "Pago mes", 7, 300),
            (1, 1, None, "SIM", "OUTRA", "Pago mes", 7, 300),
            (1, 1, "FIES", "SIM", "OUTRA", "Pago mes", 6, 300)]
    out = A.summarise_billing(_billing(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.funding, r.semester_ticket, r.avg_ticket, r.valid_count, r.payment_status) == \
        ("FIES", Decimal("0.00"), None, 0, "Parcialmente inadimplente")


@pytest.mark.parametrize("tickets,ranks,kept", [
    ((900, 900, 300), (1.5, 1.5, 3.0), None),
    ((900, 300, 300), (1.0, 2.5, 2.5), 900.0),
    ((500,), (1.0,), 500.0),
])
def test_average_rank_and_strict_top(spark, tickets, ranks, kept):
    funding = ["A", "B", "C"]
    rows = [(1, 1, funding[i], "SIM", "OUTRA", "Pago mes", 7, t) for i, t in enumerate(tickets)]
    summary = A.summarise_billing(_billing(spark, rows))
    got = sorted((r.funding, r.ticket_rank) for r in A.rank_billing_groups(summary).collect())
    assert [g[1] for g in got] == list(ranks)
    assert sum(ranks) == len(ranks) * (len(ranks) + 1) / 2
    top = A.strict_top_billing(summary).collect()
    assert ([r.avg_ticket for r in top] or [None]) == [kept]


def test_engagement_keeps_keys_listed_once(spark):
    flags = ["x"] * 8
    rows = [(1, "10", "Presencial", *flags, 1, 1.0), (1, "10", "Presencial", *flags, 1, 1.0),
            (2, "20", "Presencial", *flags, 1, 1.0), (2, "20", "EAD", *flags, 1, 1.0),
            (3, "030", "Presencial", *flags, 1, 1.0), (4, "40", None, *flags, 1, 1.0)]
    got = sorted((r.student_id, r.course_code) for r in
                 A.on_campus_engagement(spark.createDataFrame(rows, ENGAGEMENT)).collect())
    assert got == [(2, "20"), (3, "030")]


def test_profile_keeps_every_enrolment_and_matches_text_keys_exactly(spark):
    # Made-up enrolments, calls and grants; the tax ids are not real.
    enrol = spark.createDataFrame([
        (1, 30, "00000000001", 7, 1, 10, None, None),
        (1, 30, "00000000001", 7, 1, 10, None, None),
        (2, 20, "", 7, 1, 10, None, None),
        (3, 20, None, None, 9, 10, None, None)], ENROLMENTS)
    flags = ["y"] * 8
    tables = {
        "enrolments": enrol,
        "calls": spark.createDataFrame(
            [(1, "00000000001", None, None, 1, "Q", None, "ok"),
             (1, "00000000001", None, None, 1, "Q", None, "ok"),
             (2, "000.000.000-01", None, None, 1, "Q", None, "ok")],
            "call_id bigint, contact_id string, started_at timestamp_ntz, "
            "ingested_at timestamp_ntz, duration_s int, queue string, agent_id string, "
            "outcome string"),
        "scholarships": spark.createDataFrame(
            [("2020.1", 1, 30, 1, Decimal("10"), "g"), ("2019.2", 1, 30, 1, Decimal("10"), "g")],
            SCHOLARSHIPS),
        "billing": _billing(spark, [(1, 30, "PEP50", "SIM", "OUTRA", "Pago mes", 7, 10)]),
        "units": spark.createDataFrame([(7, "U7", "b", "s", None, None)],
                                       "unit_id int, unit_name string, brand string, "
                                       "state string, consultant string, nps_sample int"),
        "engagement": spark.createDataFrame(
            [(1, "030", "Presencial", *flags, 1, 1.0), (3, "20", "Presencial", *flags, 1, 1.0)],
            ENGAGEMENT),
    }
    rows = A.build_profile(tables).collect()
    # two enrolment copies x two semesters, plus the NULL tax id row
    assert len(rows) == 5
    one = [r for r in rows if r.student_id == 1]
    assert {r.call_count for r in one} == {1}
    assert {r.funding_class for r in one} == {"PEP"}
    assert {r.offer_type for r in one} == {None}  # '030' is not 30 written in decimal
    three = [r for r in rows if r.student_id == 3][0]
    assert three.call_count is None and three.offer_type == "y" and three.unit_name is None
    assert three.stage == "FORMANDO"


def test_scorecard_shares_sum_to_one_and_call_rate_zero(spark, tmp_path):
    profile = spark.createDataFrame(
        [(i, 1, None, 1, 1, 10, None, None, None, None, None, None, 100.0 if i else None,
          1, 0, 1, None, "U", *([None] * 8), stage, fc)
         for i, (stage, fc) in enumerate([("CALOURO", "FIES"), ("FORMADO", "PEP"),
                                           ("FORMADO", "PAGANTE")])],
        "student_id bigint, course_id int, tax_id string, unit_id int, term int, "
        "course_terms int, call_count bigint, semester string, scholarship_pct double, "
        "scholarship_status string, funding string, semester_ticket decimal(22,2), "
        "avg_ticket double, paid_count bigint, unpaid_count bigint, valid_count bigint, "
        "payment_status string, unit_name string, offer_type string, is_active string, "
        "re_enrolled string, prior_record string, timetable_ok string, lms_access string, "
        "ac_engagement string, academic_engagement string, stage string, funding_class string")
    r = A.score_units(profile).first()
    assert r.student_count == 3 and r.call_rate == 0.0 and r.avg_ticket == 100.0
    assert r.paid_share == 1.0
    assert abs(r.share_full_scholarship + r.share_fies + r.share_pep + r.share_paying - 1) < 1e-12
    assert abs(r.share_calouro + r.share_veterano + r.share_formando + r.share_formado - 1) < 1e-12
