"""Runs whose output has an open part (insert time, run date) checked
against the parts that are fixed, and results that must not depend on how
the data is partitioned."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campusflow.plans import analytics, jobs, reconciliation
from campusflow.plans import reconciliation_sql as RS
from campusflow.sinks.files import read_dated_copy, write_dated_copies
from tests.conftest import duck, rows_equal, scale_dir


def test_registry_append_adds_exactly_the_new_registrations(spark, tmp_path):
    folder = scale_dir("odd")
    got = jobs.registry_append(spark, folder, target_dir=str(tmp_path))
    source = reconciliation.registry_table(spark, folder)
    assert got.exceptAll(source).count() == got.count() - source.count()
    assert source.exceptAll(got).count() == 0
    added = got.exceptAll(source).drop("registered_at")
    sql = f"""WITH {RS._NEW_CTE[1:]}
              SELECT reg_no, student_code, full_name, tax_id, course_id, course, source_system,
                     remote_key, 0 AS active FROM new_registrations"""
    rows_equal(added, duck(folder).execute(sql).fetchall())
    assert got.where(F.col("registered_at").isNull()).count() == 0


def test_dated_snapshots_match_the_change_sets_and_rerun_replaces(spark, tmp_path):
    folder = scale_dir("sf0.001")
    root = str(tmp_path)
    first = {r.label: r.row_count for r in
             jobs.dated_snapshots(spark, folder, "2020-07-31", root=root).collect()}
    expected = {
        "importar_sn_2020-07-31": reconciliation.remote_imports(
            spark, folder, "2020-07-31", output_dir=str(tmp_path / "q")).count(),
        "deletado_sn_2020-07-31": reconciliation.remote_deletes(
            spark, folder, "2020-07-31", output_dir=str(tmp_path / "q")).count(),
        "ata_liberada_pda_2020-07-31": reconciliation.activations(
            spark, folder, "2020-07-31", output_dir=str(tmp_path / "q")).count(),
        "base_colacao_2020-07-31": reconciliation.snapshot_of(spark, folder).count(),
    }
    assert first == expected
    again = jobs.dated_snapshots(spark, folder, dt.date(2020, 7, 31), root=root).collect()
    assert {r.label: r.row_count for r in again} == expected
    other = jobs.dated_snapshots(spark, folder, "2020-08-01", root=root).collect()
    assert len(other) == 4
    kept = read_dated_copy(spark, root, "base_colacao", "2020-07-31")
    assert kept.count() == expected["base_colacao_2020-07-31"]


def test_a_stopped_rerun_leaves_the_old_copies(spark, tmp_path):
    def rows(n):
        return lambda _: spark.range(n)

    def stop(_):
        raise RuntimeError("stopped")
    root = str(tmp_path)
    write_dated_copies(spark, {"a": rows(1), "b": rows(2)}, root, "2020-07-31")
    with pytest.raises(RuntimeError, match="stopped"):
        write_dated_copies(spark, {"a": rows(5), "b": stop}, root, "2020-07-31")
    assert [read_dated_copy(spark, root, p, "2020-07-31").count() for p in "ab"] == [1, 2]
    write_dated_copies(spark, {"a": rows(0), "b": rows(3)}, root, "2020-07-31")
    write_dated_copies(spark, {"a": rows(9), "b": rows(9)}, root, "2020-08-01")
    assert [read_dated_copy(spark, root, p, "2020-07-31").count() for p in "ab"] == [0, 3]


@pytest.mark.parametrize("name", ["enrolment_profile", "unit_scorecard", "billing_rank_average",
                                  "calls_per_contact"])
def test_results_do_not_depend_on_partition_count(spark, name, tmp_path):
    folder = scale_dir("odd")
    job = getattr(analytics, name)
    kwargs = {"output_dir": str(tmp_path)} if name == "unit_scorecard" else {}
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(job(spark, folder, **kwargs).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    def norm(row):
        # float sums may differ in the last bits with the summation order
        return tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)

    def key(row):
        return tuple((v is None, str(v)) for v in row)

    one, many = ([norm(r) for r in rows] for rows in results)
    assert sorted(one, key=key) == sorted(many, key=key)
