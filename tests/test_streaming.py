"""Call streams and incremental merges end where one batch query ends."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from campusflow.plans import analytics as A
from campusflow.plans import reconciliation as R
from campusflow.sources.schemas import BILLING, CALLS
from campusflow.sources.tables import read_table
from campusflow.streaming import calls_stream, incremental
from tests.conftest import scale_dir

T0 = dt.datetime(2020, 3, 1, 9)


def _calls(spark, rows):
    # Made-up calls: (call_id, contact, started offset h, ingested offset h, queue)
    return spark.createDataFrame(
        [(cid, contact, T0 + dt.timedelta(hours=s), T0 + dt.timedelta(hours=i), 60, q, "a", "ok")
         for cid, contact, s, i, q in rows], CALLS)


def test_stream_restart_counts_redelivered_and_late_calls_once(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    first = [(1, "111", 0, 1, "Q"), (2, "111", 0, 2, "Q"), (3, "", 0, 1, "Q"),
             (4, None, 0, 1, "Q"), (5, "00000000000", 0, 1, "R")]
    second = [(1, "111", 0, 1, "Q"),            # redelivered after the restart
              (6, "222", 0, 24 * 5, "Q"),       # five days late
              (7, "00000000000", 24, 25, "R")]
    _calls(spark, first).write.parquet(landing)
    out = calls_stream.calls_per_contact_stream(spark, landing, state, max_files_per_trigger=1)
    assert {tuple(r) for r in out.collect()} == {("111", 2), ("00000000000", 1)}
    _calls(spark, second).write.mode("append").parquet(landing)
    out = calls_stream.calls_per_contact_stream(spark, landing, state, max_files_per_trigger=1)
    assert {tuple(r) for r in out.collect()} == {("111", 2), ("00000000000", 2), ("222", 1)}

    daily_state = str(tmp_path / "daily")
    daily = calls_stream.calls_daily_stream(spark, landing, daily_state)
    got = {(r.day.isoformat(), r.queue): (r.call_count, r.late_count) for r in daily.collect()}
    assert got == {("2020-03-01", "Q"): (4, 1), ("2020-03-01", "R"): (1, 0),
                   ("2020-03-02", "R"): (1, 0)}


def test_redelivered_call_counts_by_its_earliest_arrival(spark, tmp_path):
    early, late = ([(k, "111", 0, hours, "Q") for k in range(40)] for hours in (1, 100))
    for name, batches in (("one", [early + late]), ("two", [early, late]), ("turned", [late, early])):
        for rows in batches:
            _calls(spark, rows).write.mode("append").parquet(str(tmp_path / name))
            out = calls_stream.calls_daily_stream(spark, str(tmp_path / name), str(tmp_path / f"{name}-state"))
        assert [(r.call_count, r.late_count) for r in out.collect()] == [(40, 0)], name


def test_calls_seen_are_stored_and_not_held_by_executors(spark, tmp_path):
    _calls(spark, [(1, "111", 0, 1, "Q"), (2, "222", 0, 1, "Q")]).write.parquet(str(tmp_path / "landing"))
    for name in ("calls_per_contact_stream", "calls_daily_stream"):
        run = getattr(calls_stream, name)
        assert run(spark, str(tmp_path / "landing"), str(tmp_path / name)).count()
        assert not [p for p in (tmp_path / name).rglob("state") if any(p.iterdir())], name


def test_earlier_copy_moves_a_call_to_its_day_and_queue(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "daily")
    counts = (["day", "queue"], ["call_count", "late_count"], calls_stream.DAILY_SCHEMA)
    for rows, want in (
            ([(1, "111", 24, 90, "R"), (2, "111", 24, 25, "R")], {("2020-03-02", "R", 1, 1)}),
            ([(1, "111", 0, 30, "Q")], {("2020-03-01", "Q", 1, 0), ("2020-03-02", "R", 1, 0)}),
            ([(1, "111", 24, 40, "R"), (2, "111", 0, 24, "Q")], {("2020-03-01", "Q", 2, 0)})):
        _calls(spark, rows).write.mode("append").parquet(landing)
        out = calls_stream.calls_daily_stream(spark, landing, state)
        assert {(str(r.day), *r[1:]) for r in out.collect()} == want
        stored = calls_stream.current_table(spark, state, *counts).where("call_count + late_count > 0")
        assert {(str(r.day), *r[1:]) for r in stored.collect()} == want
        calls_stream.compact(spark, state, *counts)


def test_batch_run_again_after_a_failure_counts_once(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), tmp_path / "contacts"
    for k, folded in enumerate((False, False, True)):
        _calls(spark, [(k, "111", 0, k, "Q"), (9, "111", 0, 1, "Q")]).write.mode("append").parquet(landing)
        calls_stream.calls_per_contact_stream(spark, landing, str(state))
        if folded:
            calls_stream.compact(spark, str(state), ["contact_id"], ["call_count"], calls_stream.CONTACT_SCHEMA)
        for commit in (state / "progress" / "commits").glob(f"*{k}*"):  # as if it had stopped just before
            commit.unlink()
        out = calls_stream.calls_per_contact_stream(spark, landing, str(state))
        assert [tuple(r) for r in out.collect()] == [("111", k + 2)]


def test_calls_are_compared_once_per_run_and_not_per_batch(spark, tmp_path):
    landing = str(tmp_path / "landing")
    for run in (1, 2):
        for k in range(4):
            _calls(spark, [(k, "111", 0, run, "Q"), (run * 10 + k, "222", 0, 1, "Q")]).coalesce(1) \
                .write.mode("append").parquet(landing)
        contacts = calls_stream.calls_per_contact_stream(spark, landing, str(tmp_path / "contacts"), 1)
        daily = calls_stream.calls_daily_stream(spark, landing, str(tmp_path / "daily"), 1)
        assert {tuple(r) for r in contacts.collect()} == {("111", 4), ("222", 4 * run)}
        assert [(r.call_count, r.late_count) for r in daily.collect()] == [(4 + 4 * run, 0)]
        for name in ("contacts", "daily"):
            assert len(list((tmp_path / name / "calls").glob("batch_id=*"))) == 4 * run
            assert len(list((tmp_path / name / "changes").glob("batch_id=*"))) == run


def test_changes_of_a_count_that_stopped_are_not_read(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), tmp_path / "daily"
    for k in range(3):
        _calls(spark, [(k, "111", 0, 1, "Q")]).write.mode("append").parquet(landing)
        out = calls_stream.calls_daily_stream(spark, landing, str(state))
        if k == 0:  # as if the count of the next batch had stopped before its log row
            spark.read.parquet(str(state / "changes/batch_id=0")).write.parquet(str(state / "changes/batch_id=9"))
        assert [r.call_count for r in out.collect()] == [k + 1]


def test_stream_that_does_not_end_counts_after_every_batch(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "contacts")
    counts = calls_stream.Counts(["contact_id", "call_id", "ingested_at"], calls_stream.distinct_calls,
                                 calls_stream.contact_counts)
    _calls(spark, [(0, "111", 0, 1, "Q")]).write.parquet(landing)
    query = calls_stream.run_updates(calls_stream.read_call_stream(spark, landing), state, counts,
                                     available_now=False)
    try:
        for k in (1, 2):
            query.processAllAvailable()
            out = calls_stream.current_table(spark, state, ["contact_id"], ["call_count"],
                                             calls_stream.CONTACT_SCHEMA)
            assert [tuple(r) for r in out.collect()] == [("111", k)]
            _calls(spark, [(0, "111", 0, 1, "Q"), (k, "111", 0, k, "Q")]).write.mode("append").parquet(landing)
    finally:
        query.stop()


def test_copies_within_the_horizon_count_once(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "contacts")
    for hours in (1, 60, 61):
        _calls(spark, [(1, "111", 0, hours, "Q"), (hours, "222", 0, hours, "Q")]).write.mode("append").parquet(landing)
        out = calls_stream.calls_per_contact_stream(spark, landing, state, horizon="3 days")
    assert {tuple(r) for r in out.collect()} == {("111", 1), ("222", 3)}


def test_stream_over_real_calls_equals_batch(spark, tmp_path):
    calls = read_table(spark, scale_dir("sf0.001"), "calls")
    landing = str(tmp_path / "landing")
    calls.repartitionByRange(5, "ingested_at").write.parquet(landing)
    out = calls_stream.calls_per_contact_stream(spark, landing, str(tmp_path / "s"),
                                                max_files_per_trigger=2)
    assert out.exceptAll(A.count_calls_per_contact(calls)).count() == 0
    assert A.count_calls_per_contact(calls).exceptAll(out).count() == 0


def test_billing_merges_are_order_free_and_idempotent(spark, tmp_path):
    billing = read_table(spark, scale_dir("odd"), "billing")
    store = str(tmp_path / "store")
    bucket = F.pmod(F.col("instalment_id"), F.lit(3))
    assert incremental.merge_billing_batch(spark, store, "b2", billing.where(bucket == 2))
    assert incremental.merge_billing_batch(spark, store, "b0", billing.where(bucket == 0))
    assert not incremental.merge_billing_batch(spark, store, "b0", billing.where(bucket == 0))
    partial = incremental.billing_summary_table(spark, store)
    assert partial.exceptAll(A.summarise_billing(billing.where(bucket != 1))).count() == 0
    assert incremental.merge_billing_batch(spark, store, "b1", billing.where(bucket == 1))
    merged = incremental.billing_summary_table(spark, store)
    whole = A.summarise_billing(billing)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0


def test_billing_merge_keeps_untouched_keys(spark, tmp_path):
    rows = [(1, 1, 1, "FIES", "SIM", "OUTRA", "Pago mes", 7, None, Decimal("10.00"), None),
            (2, 2, 1, "FIES", "SIM", "OUTRA", "Em aberto", 7, None, None, None)]
    store = str(tmp_path / "store")
    incremental.merge_billing_batch(spark, store, "a", spark.createDataFrame(rows[:1], BILLING))
    incremental.merge_billing_batch(spark, store, "b", spark.createDataFrame(rows[1:], BILLING))
    got = {r.student_id: (r.semester_ticket, r.payment_status)
           for r in incremental.billing_summary_table(spark, store).collect()}
    assert got == {1: (Decimal("10.00"), "Adimplente"), 2: (Decimal("0.00"), "Inadimplente")}


def test_remote_refresh_takes_only_new_fetches(spark, tmp_path):
    pages = read_table(spark, scale_dir("odd"), "remote_pages")
    store = str(tmp_path / "store")
    times = sorted(r[0] for r in pages.select("fetched_at").distinct().collect())
    for i, t in enumerate(times):
        incremental.refresh_remote_snapshot(spark, store, pages.where(F.col("fetched_at") <= t),
                                            f"run{i}")
    assert incremental.refresh_remote_snapshot(spark, store, pages, "again") == 0
    got = incremental.remote_snapshot_table(spark, store)
    want = R.remote_snapshot(spark, scale_dir("odd"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_compaction_keeps_the_current_table(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _calls(spark, [(1, "111", 0, 1, "Q"), (2, "222", 0, 1, "Q")]).write.parquet(landing)
    before = calls_stream.calls_per_contact_stream(spark, landing, state)
    upto = calls_stream.compact(spark, state, ["contact_id"], ["call_count"],
                                calls_stream.CONTACT_SCHEMA)
    assert upto is not None
    after = calls_stream.current_table(spark, state, ["contact_id"], ["call_count"],
                                       calls_stream.CONTACT_SCHEMA)
    assert sorted(before.collect()) == sorted(after.collect())
    _calls(spark, [(3, "111", 0, 2, "Q"), (1, "111", 0, 1, "Q")]).write.mode("append") \
        .parquet(landing)
    out = calls_stream.calls_per_contact_stream(spark, landing, state)
    assert {tuple(r) for r in out.collect()} == {("111", 2), ("222", 1)}
