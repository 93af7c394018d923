"""The paged remote source and the remote delete sink, without a server:
the file transport serves pages from a local JSON array."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from campusflow.functions.json import flatten_json
from campusflow.sinks.jdbc import merge_statement
from campusflow.sinks.remote import delete_by_key
from campusflow.sources import remote
from campusflow.sources.paged import HttpTransport, scan_paged
from campusflow.sources.schemas import REMOTE_BODY


def _records(n):
    # Made-up remote records; every third has no ceremony date field at all.
    out = []
    for i in range(n):
        rec = {"sys_id": f"{i:032x}", "u_ra": f"RA{i % 997}", "u_cpf": f"{i:011d}",
               "sys_created_on": "2020-01-02 03:04:05"}
        if i % 3:
            rec["u_data_colacao_digital"] = "" if i % 2 else "2020-07-15"
        if i % 5 == 0:
            rec["u_curso"] = {"codigo": str(i), "nome": "DIREITO"}
        out.append(rec)
    return out


@pytest.mark.parametrize("size,pages", [(0, 0), (10, 1), (20, 2), (21, 3)])
def test_paged_source_plans_one_partition_per_page(spark, tmp_path, size, pages):
    path = tmp_path / "table.json"
    path.write_text(json.dumps(_records(size)))
    log = scan_paged(spark, page_size=10, transport="file", path=str(path))
    assert log.rdd.getNumPartitions() == max(pages, 1) or pages == 0
    assert log.count() == pages
    assert remote.snapshot(log).count() == size


def test_scan_reconcile_delete_loop(spark, tmp_path):
    path = tmp_path / "table.json"
    path.write_text(json.dumps(_records(55)))
    opts = {"transport": "file", "path": str(path)}
    snap = remote.snapshot(scan_paged(spark, page_size=20, **opts))
    blank = snap.where(F.col("ceremony_date") == "")
    n_blank = blank.count()
    assert n_blank > 0
    delete_by_key(blank, partitions=3, **opts)
    delete_by_key(blank, **opts)  # deleting again is a no-op
    after = remote.snapshot(scan_paged(spark, page_size=20, **opts))
    assert after.count() == 55 - n_blank
    assert after.where(F.col("ceremony_date") == "").count() == 0


def test_flatten_json_names_nested_fields(spark):
    body = json.dumps({"result": _records(6)})
    df = spark.createDataFrame([(1, body), (2, '{"error": {}}')], "fetch_id int, body string")
    flat = flatten_json(df, "body", REMOTE_BODY, records_field="result", keep=("fetch_id",))
    assert "u_curso_codigo" in flat.columns
    rows = flat.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(6))
    assert rows[0].u_curso_codigo == "0" and rows[1].u_curso_codigo is None
    assert rows[0].u_data_colacao_digital is None and rows[2].u_data_colacao_digital == "2020-07-15"


def test_missing_total_is_an_error(monkeypatch):
    class Answer:  # made up: a service that leaves the total out
        headers = {}
        __enter__ = lambda self: self
        __exit__ = lambda self, *_: None

    transport = HttpTransport({"endpoint": "http://example.invalid/table"})
    monkeypatch.setattr(transport, "_request", lambda *_: Answer())
    with pytest.raises(OSError, match="no total"):
        transport.total()
    Answer.headers = {"X-Total-Count": "0"}
    assert transport.total() == 0


def test_merge_statement_is_one_set_based_update():
    sql = merge_statement("aluno", "aluno_stage", ["cpf"], ["ativo"])
    assert sql == ("MERGE INTO aluno t USING aluno_stage s ON "
                   "((t.cpf = s.cpf OR (t.cpf IS NULL AND s.cpf IS NULL))) "
                   "WHEN MATCHED THEN UPDATE SET ativo = s.ativo")


def test_staged_writes_run_one_statement_after_the_staging_write(spark, monkeypatch):
    # No database runs here: the JDBC write is replaced by a recorder.
    from campusflow.sinks import jdbc
    calls = []
    monkeypatch.setattr(jdbc, "_write", lambda df, url, table, mode, props, batch:
                        calls.append(("write", table, mode, sorted(tuple(r) for r in df.collect()))))
    df = spark.createDataFrame([("1", 1), ("1", 1), ("2", 1)], "cpf string, ativo int")
    jdbc.update_by_key(df, "jdbc:x", "aluno", ["cpf"], ["ativo"], "aluno_stage",
                       execute=lambda sql: calls.append(("sql", sql)))
    assert calls[0] == ("write", "aluno_stage", "overwrite", [("1", 1), ("2", 1)])
    assert calls[1][0] == "sql" and calls[1][1].startswith("MERGE INTO aluno t USING aluno_stage")
    calls.clear()
    jdbc.append_rows(df, "jdbc:x", "aluno", staging_table="aluno_new",
                     execute=lambda sql: calls.append(("sql", sql)))
    assert [c[0] for c in calls] == ["write", "sql"]
    assert calls[1][1] == "INSERT INTO aluno (cpf, ativo) SELECT cpf, ativo FROM aluno_new"
    with pytest.raises(ValueError):
        jdbc.append_rows(df, "jdbc:x", "aluno", staging_table="aluno_new")
