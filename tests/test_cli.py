"""The command line writes a report or runs a job."""

from __future__ import annotations

from campusflow.__main__ import find_report, main
from tests.conftest import scale_dir


def test_cli_writes_a_report_as_csv(spark, tmp_path, capsys):
    out = str(tmp_path / "rate")
    main(["unit_call_rate", "--source", scale_dir("sf0.001"), "--output", out,
          "--format", "csv", "--order-by", "unit_name"])
    assert "wrote" in capsys.readouterr().out
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["unit_name", "student_count", "total_calls", "call_rate"]
    assert back.count() == spark.read.parquet(
        f"{scale_dir('sf0.001')}/units.parquet").where("unit_name IS NOT NULL") \
        .select("unit_name").distinct().join(back, "unit_name", "left_semi").count()


def test_cli_runs_the_sync_job(spark, tmp_path, capsys):
    main(["graduation_sync_run", "--source", scale_dir("sf0.001"), "--run-date", "2020-07-31",
          "--state", str(tmp_path / "state")])
    printed = capsys.readouterr().out
    assert "registered" in printed and "archived" in printed


def test_unknown_report_is_refused():
    import pytest
    with pytest.raises(SystemExit):
        find_report("no_such_report")
