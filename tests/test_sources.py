"""Declared schemas are enforced and NaN becomes NULL on ingest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from campusflow.plans import audits
from campusflow.sinks.files import checkpoint_table, snapshot_path, write_snapshot
from campusflow.sources.tables import SchemaMismatch, read_table
from tests.conftest import scale_dir


def test_missing_or_mistyped_column_fails(spark, tmp_path):
    source = str(tmp_path)
    enrol = spark.read.parquet(f"{scale_dir('sf0.001')}/enrolments.parquet")
    enrol.drop("term").write.parquet(f"{source}/enrolments.parquet")
    with pytest.raises(SchemaMismatch, match="missing column term"):
        read_table(spark, source, "enrolments")
    calls = spark.read.parquet(f"{scale_dir('sf0.001')}/calls.parquet")
    calls.withColumn("call_id", F.col("call_id").cast("string")) \
         .write.parquet(f"{source}/calls.parquet")
    with pytest.raises(SchemaMismatch, match="call_id is string"):
        read_table(spark, source, "calls")


def test_schema_is_checked_on_every_read_and_file(spark, tmp_path):
    source, path = str(tmp_path), str(tmp_path / "enrolments.parquet")
    enrol = spark.read.parquet(f"{scale_dir('sf0.001')}/enrolments.parquet")
    enrol.write.parquet(path)
    assert read_table(spark, source, "enrolments").count() == enrol.count()
    enrol.drop("term").write.mode("append").parquet(path)  # only some files lack it
    with pytest.raises(SchemaMismatch, match="missing column term"):
        read_table(spark, source, "enrolments")
    enrol.drop("term").write.mode("overwrite").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column term"):
        read_table(spark, source, "enrolments")


def test_nan_becomes_null_and_ingest_report_counts_it(spark):
    folder = scale_dir("odd")
    raw = spark.read.parquet(f"{folder}/engagement.parquet")
    nans = raw.where(F.isnan("attendance_pct")).count()
    clean = read_table(spark, folder, "engagement")
    assert clean.where(F.isnan("attendance_pct")).count() == 0
    assert clean.where(F.col("attendance_pct").isNull()).count() == \
        raw.where(F.col("attendance_pct").isNull() | F.isnan("attendance_pct")).count()
    report = {r.table_name: (r.row_count, r.nan_count)
              for r in audits.source_ingest(spark, folder).collect()}
    assert report["engagement"] == (raw.count(), nans) and len(report) == 11


def test_checkpoint_keeps_types_and_leading_zeros(spark, tmp_path):
    df = spark.createDataFrame([("00012345678", 1)], "tax_id string, n bigint")
    back = checkpoint_table(df, str(tmp_path / "ck"))
    assert back.dtypes == df.dtypes and back.first().tax_id == "00012345678"


def test_dated_snapshot_rerun_replaces_with_empty_set(spark, tmp_path):
    root = str(tmp_path)
    df = spark.createDataFrame([(1,)], "x int")
    write_snapshot(df, root, "deletado_sn", "2020-07-31")
    write_snapshot(df, root, "deletado_sn", "2020-08-01")
    write_snapshot(df.where("x > 1"), root, "deletado_sn", "2020-07-31")
    assert spark.read.parquet(snapshot_path(root, "deletado_sn", "2020-07-31")).count() == 0
    assert spark.read.parquet(snapshot_path(root, "deletado_sn", "2020-08-01")).count() == 1
    assert snapshot_path(root, "x", "2020-07-31").endswith("run_date=2020-07-31/x_2020-07-31")
