"""Physical plans: no Python evaluation, no nested-loop or cartesian join,
filters and column pruning reach the Parquet scans, and aggregates combine
map-side before their shuffle."""

from __future__ import annotations

import contextlib
import io

import pytest

from campusflow.plans import analytics, audits, reconciliation
from tests.conftest import scale_dir

REPORTS = [
    (analytics, "enrolment_profile"), (analytics, "unit_scorecard"),
    (analytics, "advisor_portfolios"), (analytics, "unit_call_rate"),
    (analytics, "billing_strict_top"), (analytics, "calls_per_enrolment"),
    (reconciliation, "new_registrations"), (reconciliation, "remote_imports"),
    (reconciliation, "remote_deletes"), (reconciliation, "activations"),
    (reconciliation, "graduate_remote_diff"), (reconciliation, "sync_dry_run"),
    (audits, "enrolments_without_billing"), (audits, "blank_key_audit"),
    (audits, "queue_match_rate"),
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin",
             "CartesianProduct", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("module,name", REPORTS, ids=[n for _, n in REPORTS])
def test_plan_stays_in_the_jvm_without_pairwise_joins(spark, module, name):
    plan = _plan(getattr(module, name)(spark, scale_dir("sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name} plans {operator}"


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(analytics.billing_summary(spark, scale_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(due_month), EqualTo(due_month,7), IsNotNull(funding)" in plan
    assert "paid_at" not in plan and "instalment_id" not in plan.split("ReadSchema")[1]
    calls = _plan(analytics.calls_per_contact(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<call_id:bigint,contact_id:string>" in calls


def test_caller_counts_combine_before_the_shuffle(spark):
    plan = _plan(analytics.calls_per_contact(spark, scale_dir("sf0.001")))
    assert plan.count("partial_count(distinct") == 1
    assert "Exchange hashpartitioning(contact_id" in plan
