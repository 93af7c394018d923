"""Reconciliation rules on rows built here, and the whole sync run."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from campusflow.plans import jobs
from campusflow.plans import reconciliation as R
from campusflow.sources import remote
from campusflow.sources.schemas import GRADUATES, REGISTRY, REMOTE_PAGES
from tests.conftest import scale_dir

T0 = dt.datetime(2020, 7, 30)


def _pages(spark, bodies, statuses=None):
    # Made-up fetch log: bodies shaped like the remote table's JSON pages.
    rows = [(i + 1, 0, 10000, T0 + dt.timedelta(hours=i), (statuses or [200] * len(bodies))[i],
             b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, REMOTE_PAGES)


def _record(i, key=None, cpf=None, date="", **extra):
    rec = {"sys_id": f"{i:032x}", "u_ra": key, "u_cpf": cpf,
           "sys_created_on": "2020-02-01 10:00:00", "u_data_colacao_digital": date}
    rec.update(extra)
    return rec


@pytest.mark.parametrize("size", [0, 1, 9999, 10000, 10001])
def test_page_bounds_every_record_once(spark, size):
    records = [_record(i) for i in range(size)]
    bodies = [{"result": records[o:o + 10000]} for o in range(0, max(size, 1), 10000)]
    pages = _pages(spark, bodies)
    assert remote.page_records(pages).count() == size
    assert remote.snapshot(pages).count() == size


def test_snapshot_takes_latest_fetch_and_skips_failed(spark):
    old = _record(1, "K", "1", "", u_curso={"codigo": "7", "nome": "X"}, u_polo="P")
    new = dict(_record(1, "K", "1", "2020-07-01"))
    pages = _pages(spark, [{"result": [old, _record(2, "L", "2", None)]}, {"result": [new]},
                           {"error": {"message": "failed"}}], [200, 200, 500])
    snap = {r.record_id: r for r in remote.snapshot(pages).collect()}
    assert snap[f"{1:032x}"].ceremony_date == "2020-07-01"
    assert snap[f"{1:032x}"].course_code is None and snap[f"{2:032x}"].ceremony_date is None
    log = {r.fetch_id: r for r in remote.page_log(pages).collect()}
    assert (log[1].record_count, log[1].accepted, log[1].new_records) == (2, True, 2)
    assert (log[2].record_count, log[2].accepted, log[2].new_records) == (1, True, 0)
    assert (log[3].record_count, log[3].accepted, log[3].new_records) == (0, False, 0)


def _grad(spark, rows):
    full = []
    for code, reg, tax, key, registrar, course in rows:
        full.append((code, reg, "N", tax, 1, course, "U", None, None, None, None, None,
                     registrar, None, "EAD", None, None, 0, "2020.1", T0, key))
    return spark.createDataFrame(full, GRADUATES)


def _registry(spark, rows):
    return spark.createDataFrame(
        [(reg, 1, "N", tax, 1, "C", "EAD", key, active, T0) for reg, tax, key, active in rows],
        REGISTRY)


def test_null_keys_match_and_registrar_rules(spark):
    grads = _grad(spark, [(1, None, "1", "K1", "S", "ENFERMAGEM"),
                          (2, "R2", "2", "K2", None, "DIREITO"),
                          (3, "R3", "3", None, "", "ENFERMAGEM "),
                          (3, "R3", "3", None, "", "ENFERMAGEM "),
                          (4, "R4", "4", "K4", "S", "ENGENHARIA CIVIL")])
    registry = _registry(spark, [(None, "9", "K9", 0), ("R4", "4", "K4", 0), ("R4", "4", "K4", 1)])
    conformed = R.conform_graduates([grads])
    assert conformed.count() == 4
    new = {r.reg_no for r in R.new_registration_rows(conformed, registry).collect()}
    assert new == {"R3"}  # NULL reg_no is registered; blank registrar is present
    held = {r.reg_no for r in R.missing_registrar_rows(conformed, registry).collect()}
    assert held == {"R2"}
    courses = {r.course for r in conformed.collect()}
    assert " de ENGERMAGEM" in courses and "ENFERMAGEM " in courses
    dup = R.duplicate_registrations(registry).collect()
    assert [(r.reg_no, r.row_count, r.active_rows) for r in dup] == [("R4", 2, 1)]


def test_rows_made_equal_by_the_course_fix_both_stay(spark):
    grads = _grad(spark, [(1, "R1", "1", "K1", "S", "ENGENHARIA CIVIL"),
                          (1, "R1", "1", "K1", "S", "ENGENHARIA CIVIL"),
                          (1, "R1", "1", "K1", "S", "de ENGENHARIA CIVIL")])
    conformed = R.conform_graduates([grads])
    assert [r.course for r in conformed.collect()] == ["de ENGENHARIA CIVIL"] * 2
    registry, snap = _registry(spark, [("R9", "9", "K9", 0)]), remote.snapshot(_pages(spark, [{"result": []}]))
    new = R.new_registration_rows(conformed, registry)
    assert new.count() == R.remote_import_rows(new, snap).count() == 2


def test_blank_and_null_dates_for_deletes_and_activations(spark):
    pages = _pages(spark, [{"result": [
        _record(1, "A", "", ""), _record(2, "B", None, None), _record(3, "C", "7", "2020-07-15"),
        _record(4, None, "8", "")]}])
    snap = remote.snapshot(pages)
    grads = _grad(spark, [(1, "R1", "1", None, "S", "X")])
    deletes = {r.remote_key for r in R.remote_delete_rows(R.conform_graduates([grads]), snap)
               .collect()}
    assert deletes == {"A"}  # NULL date kept; NULL key matched by the graduate's NULL key
    registry = _registry(spark, [("R1", "", "A", 0), ("R2", None, "B", 0), ("R3", "7", "C", 0),
                                 ("R4", "7", "C", 0)])
    acts = sorted((r.reg_no, r.record_id[-1]) for r in R.activation_pairs(registry, snap)
                  .collect())
    assert acts == [("R2", "2"), ("R3", "3"), ("R4", "3")]
    assert R.count_activation_pairs(registry, snap).first().row_count == 3
    active = {r.reg_no: r.active for r in jobs.activate_registry(registry, snap).collect()}
    assert active == {"R1": 0, "R2": 1, "R3": 1, "R4": 1}


def test_sync_run_resumes_after_any_step_and_second_run_is_empty(spark, tmp_path):
    source = scale_dir("sf0.001")
    day = dt.date(2020, 7, 31)
    clean = jobs.graduation_sync_run(spark, source, day, state_dir=str(tmp_path / "clean"))
    expected = {r.action: r.row_count for r in clean.collect()}
    assert set(expected) == set(jobs.SYNC_ACTIONS) and expected["registered"] > 0
    for step in jobs.SYNC_STEPS:
        state = str(tmp_path / f"stop-{step}")
        with pytest.raises(jobs.StopAfter):
            jobs.graduation_sync_run(spark, source, day, state_dir=state, stop_after=step)
        resumed = jobs.graduation_sync_run(spark, source, day, state_dir=state)
        assert {r.action: r.row_count for r in resumed.collect()} == expected
        assert (jobs.sync_targets(spark, state)[0].exceptAll(
            jobs.sync_targets(spark, str(tmp_path / "clean"))[0]).count() == 0)
    again = jobs.graduation_sync_run(spark, source, day, state_dir=str(tmp_path / "clean"))
    got = {r.action: r.row_count for r in again.collect()}
    assert got["registered"] == got["import_file"] == got["deleted"] == 0
    registry = jobs.sync_targets(spark, str(tmp_path / "clean"))[0]
    source_rows = R.registry_table(spark, source).count()
    assert registry.count() == source_rows + expected["registered"]
    assert registry.where(F.col("active") == 1).count() >= \
        R.registry_table(spark, source).where(F.col("active") == 1).count()


def test_sync_run_takes_fetches_that_came_since_the_last_run(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    for table in Path(scale_dir("sf0.001")).glob("*.parquet"):
        if table.name != "remote_pages.parquet":
            (source / table.name).symlink_to(table)
    pages = R.remote_pages_table(spark, scale_dir("sf0.001"))
    first, later = pages.where(F.col("fetched_at") <= T0), pages.where(F.col("fetched_at") > T0)
    state = str(tmp_path / "state")
    first.write.parquet(f"{source}/remote_pages.parquet")
    jobs.graduation_sync_run(spark, str(source), "2020-07-31", state_dir=state)
    kept = {r.record_id for r in jobs.sync_targets(spark, state)[1].collect()}
    added = {r.record_id for r in remote.snapshot(later).collect()}
    assert added - kept
    later.write.mode("append").parquet(f"{source}/remote_pages.parquet")
    second = jobs.graduation_sync_run(spark, str(source), "2020-08-01", state_dir=state)
    assert {r.action: r.row_count for r in second.collect()}["archived"] == len(kept | added)


def test_dry_run_changes_nothing_and_counts_all_actions(spark):
    rows = {r.action: r.row_count for r in R.sync_dry_run(spark, scale_dir("sf0.001")).collect()}
    assert set(rows) == {"stacked", "conformed", "new_registrations", "remote_imports",
                         "remote_deletes", "activations", "remote_records"}
    assert rows["stacked"] >= rows["conformed"] >= rows["new_registrations"]


def test_snapshot_check_rejects_doubled_records_and_quarantines_failures(spark, tmp_path):
    pages = _pages(spark, [{"result": [_record(1, "K"), _record(2, "L")]},
                           {"error": {"message": "failed"}}], [200, 500])
    good = remote.snapshot(pages)
    remote.check_snapshot(pages, good)
    with pytest.raises(remote.PageLoss):
        remote.check_snapshot(pages, good.unionByName(good.limit(1)))
    assert [r.http_status for r in remote.failed_fetches(pages).collect()] == [500]
    out = str(tmp_path / "out")
    stored = R.remote_snapshot(spark, scale_dir("odd"), output_dir=out)
    assert stored.count() == R.snapshot_of(spark, scale_dir("odd")).count()
    assert spark.read.parquet(f"{out}/quarantine/failed_fetches").where("http_status = 200") \
        .count() == 0


def test_sync_run_refuses_too_many_deletes(spark, tmp_path):
    state = str(tmp_path / "guarded")
    with pytest.raises(jobs.TooManyDeletes):
        jobs.graduation_sync_run(spark, scale_dir("sf0.001"), dt.date(2020, 7, 31),
                                 state_dir=state, max_delete_share=0.0)
    assert spark.read.parquet(f"{state}/runs/2020-07-31/attempt-1/stage/remote_deletes").count() > 0
    resumed = jobs.graduation_sync_run(spark, scale_dir("sf0.001"), dt.date(2020, 7, 31),
                                       state_dir=state)
    assert {r.action for r in resumed.collect()} == set(jobs.SYNC_ACTIONS)
