"""Declared schemas of every raw source.

Nothing is inferred: a reader checks the stored columns against these and
fails on a missing column or a column of another type.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS, DT = T.TimestampNTZType(), T.DateType()

UNITS = _schema(("unit_id", I), ("unit_name", S), ("brand", S), ("state", S),
                ("consultant", S), ("nps_sample", I))

ENROLMENTS = _schema(("student_id", L), ("course_id", I), ("tax_id", S), ("unit_id", I),
                     ("term", I), ("course_terms", I), ("shift", S), ("status", S))

CALLS = _schema(("call_id", L), ("contact_id", S), ("started_at", TS), ("ingested_at", TS),
                ("duration_s", I), ("queue", S), ("agent_id", S), ("outcome", S))

BILLING = _schema(("instalment_id", L), ("student_id", L), ("course_id", I), ("funding", S),
                  ("cash_flag", S), ("ledger", S), ("pay_timing", S), ("due_month", I),
                  ("due_date", DT), ("amount", T.DecimalType(12, 2)), ("paid_at", TS))

SCHOLARSHIPS = _schema(("semester", S), ("student_id", L), ("course_id", I), ("bill_month", I),
                       ("pct", T.DecimalType(5, 2)), ("grant_type", S))

ENGAGEMENT_FLAGS = ("offer_type", "is_active", "re_enrolled", "prior_record", "timetable_ok",
                    "lms_access", "ac_engagement", "academic_engagement")

ENGAGEMENT = _schema(("student_id", L), ("course_code", S), ("modality", S),
                     *[(name, S) for name in ENGAGEMENT_FLAGS],
                     ("lms_logins", I), ("attendance_pct", D))

# The 21 columns shared by the three graduate extracts, in extract order.
GRADUATES = _schema(("student_code", L), ("reg_no", S), ("full_name", S), ("tax_id", S),
                    ("course_id", I), ("course", S), ("unit", S), ("unit_address", S),
                    ("company_tax_id", S), ("company_id", I), ("brand", S), ("director", S),
                    ("registrar", S), ("venue", S), ("source_system", S), ("degree", S),
                    ("ceremony_date", DT), ("active", I), ("period", S), ("imported_at", TS),
                    ("remote_key", S))

REGISTRY = _schema(("reg_no", S), ("student_code", L), ("full_name", S), ("tax_id", S),
                   ("course_id", I), ("course", S), ("source_system", S), ("remote_key", S),
                   ("active", I), ("registered_at", TS))

REMOTE_PAGES = _schema(("fetch_id", L), ("page_offset", L), ("page_limit", I),
                       ("fetched_at", TS), ("http_status", I), ("body", S))

# Requests of repeated whole reads of the remote tables, with response headers.
HEADERS = T.ArrayType(_schema(("name", S), ("value", S)))
REMOTE_READS = _schema(("request_id", L), ("table_id", L), ("run_id", L), ("page_offset", L),
                       ("page_limit", I), ("requested_at", TS), ("http_status", I),
                       ("headers", HEADERS), ("body", S))

# One record of the remote graduation table as it arrives in a page body.
REMOTE_RECORD = T.StructType([
    T.StructField("sys_id", S), T.StructField("u_ra", S), T.StructField("u_cpf", S),
    T.StructField("sys_created_on", S), T.StructField("u_data_colacao_digital", S),
    T.StructField("u_curso", T.StructType([T.StructField("codigo", S),
                                            T.StructField("nome", S)])),
    T.StructField("u_polo", S),
])

REMOTE_BODY = T.StructType([T.StructField("result", T.ArrayType(REMOTE_RECORD))])

# The flat snapshot of the remote table.
REMOTE_SNAPSHOT = _schema(("record_id", S), ("remote_key", S), ("tax_id", S),
                          ("ceremony_date", S), ("created_at", TS), ("course_code", S),
                          ("course_name", S), ("hub", S))

SOURCES: dict[str, T.StructType] = {
    "units": UNITS,
    "enrolments": ENROLMENTS,
    "calls": CALLS,
    "billing": BILLING,
    "scholarships": SCHOLARSHIPS,
    "engagement": ENGAGEMENT,
    "grads_campus": GRADUATES,
    "grads_online_prev": GRADUATES,
    "grads_online_curr": GRADUATES,
    "registry": REGISTRY,
    "remote_pages": REMOTE_PAGES,
}

ANALYTICS_SOURCES = ("enrolments", "calls", "scholarships", "billing", "units", "engagement")
GRADUATE_EXTRACTS = ("grads_campus", "grads_online_prev", "grads_online_curr")
