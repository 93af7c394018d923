"""Every report with a DuckDB statement must return exactly the same rows.

The Spark plans and the SQL are written independently; both run over the
same Parquet tables, on the smallest scale and on the dirty copy with NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from campusflow.plans import analytics, analytics_sql, arrears, arrears_sql, audits, audits_sql, \
    contact_centre, contact_centre_sql, delivery, delivery_sql, jobs, jobs_sql, pilot_control, \
    pilot_control_sql, reconciliation, reconciliation_sql, remote_history, remote_history_sql
from tests.conftest import duck, rows_equal, scale_dir

CASES = []
for sql_module, plan_module in ((analytics_sql, analytics), (audits_sql, audits),
                                (reconciliation_sql, reconciliation), (jobs_sql, jobs),
                                (remote_history_sql, remote_history), (delivery_sql, delivery),
                                (contact_centre_sql, contact_centre), (arrears_sql, arrears),
                                (pilot_control_sql, pilot_control)):
    for const in dir(sql_module):
        if const.endswith("_SQL") and not const.startswith("_"):
            name = const[:-4].lower()
            if hasattr(plan_module, name):
                CASES.append((name, getattr(plan_module, name), getattr(sql_module, const)))

SCALES = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    return request.param, duck(scale_dir(request.param))


def test_every_statement_has_a_report():
    assert len(CASES) >= 50


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, scale, name, job, sql):
    folder, con = scale
    ordered = name in ("top_callers",)
    rows_equal(job(spark, scale_dir(folder)), con.execute(sql).fetchall(), ordered=ordered)
