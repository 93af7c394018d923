"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from campusflow.session import build_session
from campusflow.sources.schemas import SOURCES


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="campusflow-tests-")
    session = build_session(
        "campusflow-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
              "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every source registered as a view."""
    con = duckdb.connect()
    for name in (*SOURCES, "remote_reads"):
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("d", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, list):
        return ("l", tuple(_norm(x) for x in v))
    return ("v", v)


def _key(row):
    return tuple((0, "") if v is None else (1, repr(_norm(v))) for v in row)


def _same(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_df, duck_rows, columns=None, ordered=False):
    """Compare a Spark result with DuckDB rows as multisets (or in order).

    Floating point values are compared with a relative tolerance; exact
    types (integers, decimals, text) must match exactly.
    """
    got = [tuple(r) for r in spark_df.collect()]
    want = [tuple(r) for r in duck_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if not ordered:
        rounded = lambda row: tuple(round(v, 6) if isinstance(v, float) and not math.isnan(v)
                                    else v for v in row)
        got = sorted(got, key=lambda r: _key(rounded(r)))
        want = sorted(want, key=lambda r: _key(rounded(tuple(float(v) if isinstance(v, float)
                                                             else v for v in r))))
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        assert all(_same(x, y) for x, y in zip(g, w)), f"{g} != {w}"
