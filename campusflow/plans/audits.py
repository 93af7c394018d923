"""Data-quality audits: rows the reports lose, repeat or cannot place.

Each audit explains a gap in a report (a tied billing maximum, a repeated
engagement key, a missing campus...). They are written as aggregates over
tagged key sets rather than chains of joins wherever possible: a union of
keys followed by one ``groupBy`` shuffles once and combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.scalars import fill_missing, is_white, safe_ratio
from campusflow.operators.aggregates import profile, profile_approx
from campusflow.operators.joins import anti_join
from campusflow.operators.setops import union_sources
from campusflow.plans import analytics as A
from campusflow.plans import reconciliation as R
from campusflow.sources.schemas import SOURCES
from campusflow.sources.tables import read_table

KEY = list(A.ENROLMENT_KEY)
PROFILED_ENGAGEMENT = ("student_id", "lms_logins", "attendance_pct")
APPROX_LG_K = 14


# ---------------------------------------------------------------------------
# Builders

def tied_billing_groups(summary: DataFrame) -> DataFrame:
    """Enrolments whose highest average ticket (NULL as 0) is held by two or
    more funding groups. Two aggregations: rows per (enrolment, ticket),
    then the count at the maximum ticket."""
    filled = summary.withColumn("avg_ticket", fill_missing("avg_ticket", 0.0))
    per_value = filled.groupBy(*KEY, "avg_ticket").agg(F.count(F.lit(1)).alias("n"))
    top = per_value.groupBy(*KEY).agg(
        F.max("avg_ticket").alias("max_avg_ticket"),
        F.max_by("n", "avg_ticket").cast("bigint").alias("tied_rows"))
    return top.where(F.col("tied_rows") >= 2)


def repeated_engagement_keys(engagement: DataFrame) -> DataFrame:
    """On-campus (student_id, course_code) keys with two or more rows, with
    the number of distinct whole rows among them (NULL equals NULL and NaN
    equals NaN, as in Spark grouping)."""
    on_campus = engagement.where(F.col("modality") == "Presencial")
    per_row = on_campus.groupBy(*on_campus.columns).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy("student_id", "course_code").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
    return per_key.where(F.col("row_count") >= 2)


def semester_fanout(scholarship_status: DataFrame) -> DataFrame:
    """Enrolments with scholarship rows in two or more semesters. The list
    holds one entry per semester of one enrolment, so it stays small."""
    grouped = scholarship_status.groupBy(*KEY).agg(
        F.count_distinct("semester").cast("bigint").alias("semester_count"),
        F.sort_array(F.collect_set("semester")).alias("semesters"))
    return grouped.where(F.col("semester_count") >= 2)


def enrolments_lacking_billing(enrolments: DataFrame, billing: DataFrame) -> DataFrame:
    """Enrolments that get no billing columns in the profile, with the reason.

    The five key sets involved (enrolments, kept top rows, tied enrolments,
    summarised enrolments, billed enrolments) are tagged, stacked and
    grouped once on the enrolment key."""
    summary = A.summarise_billing(billing)

    def tagged(df, tag):
        return df.select(*KEY).withColumn("tag", F.lit(tag))

    stacked = union_sources([
        tagged(A.clean_enrolments(enrolments), "enrolled"),
        tagged(A.strict_top_billing(summary), "top"),
        tagged(tied_billing_groups(summary), "tied"),
        tagged(summary, "summary"),
        tagged(billing, "billed"),
    ])
    flags = stacked.groupBy(*KEY).agg(*[
        F.max(F.col("tag") == t).alias(t) for t in ("enrolled", "top", "tied", "summary",
                                                     "billed")])
    lacking = flags.where(F.col("enrolled") & ~F.col("top"))
    reason = (F.when(F.col("tied"), F.lit("tied"))
               .when(F.col("billed") & ~F.col("summary"), F.lit("no_summary"))
               .otherwise(F.lit("not_billed")))
    return lacking.select(*KEY, reason.alias("reason"))


def enrolments_without_unit(enrolments: DataFrame, units: DataFrame) -> DataFrame:
    """Clean enrolments whose campus gives no name, with the reason."""
    clean = A.clean_enrolments(enrolments).select(*KEY, "unit_id")
    u = units.select("unit_id", "unit_name", F.lit(True).alias("known"))
    joined = clean.join(u, "unit_id", "left")
    reason = (F.when(F.col("unit_id").isNull(), F.lit("null_unit"))
               .when(F.col("known").isNull(), F.lit("unknown_unit"))
               .when(F.col("unit_name").isNull(), F.lit("unnamed_unit")))
    return (joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
                  .select(*KEY, "unit_id", "reason"))


def unmatched_callers(calls: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Callers whose id equals no enrolled tax id (exact text)."""
    cpc = A.count_calls_per_contact(calls)
    tax_ids = A.clean_enrolments(enrolments).select("tax_id").where(F.col("tax_id").isNotNull())
    return anti_join(cpc, tax_ids, "contact_id", "tax_id", null_safe=False)


def match_rate_per_queue(calls: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Per call queue: distinct calls, those whose caller id equals an
    enrolled (non-empty) tax id exactly, and their share.

    Calls are first reduced to distinct call counts per (queue, caller), so
    a placeholder caller is one row per queue before the join; the tax id
    side is reduced to distinct ids.
    """
    per_caller = calls.groupBy("queue", "contact_id").agg(
        F.count_distinct("call_id").alias("calls"))
    ids = (A.clean_enrolments(enrolments).select(F.col("tax_id").alias("__id"))
           .where(F.col("__id").isNotNull()).distinct().withColumn("__hit", F.lit(True)))
    joined = per_caller.join(ids, per_caller["contact_id"] == ids["__id"], "left")
    grouped = joined.groupBy("queue").agg(
        F.sum("calls").cast("bigint").alias("call_count"),
        F.coalesce(F.sum(F.when(F.col("__hit"), F.col("calls"))), F.lit(0)).cast("bigint")
         .alias("matched_calls"))
    return grouped.withColumn("match_rate", safe_ratio("matched_calls", "call_count"))


def key_quality(parts: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows, NULL and blank counts of each (table, column) join key."""
    rows = []
    for table, column, df in parts:
        c = F.col(column)
        rows.append(df.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count(F.when(c.isNull(), F.lit(1))).cast("bigint").alias("null_count"),
            F.count(F.when(is_white(c), F.lit(1))).cast("bigint").alias("blank_count"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "rows", "null_count", "blank_count"))
    return union_sources(rows)


def ingest_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and NaN values per table; NaN is what ingest turns into NULL."""
    parts = []
    for name, df in tables.items():
        floats = [f.name for f in df.schema.fields
                  if f.dataType.typeName() in ("double", "float")]
        nan = sum((F.count(F.when(F.isnan(f), F.lit(1))) for f in floats), F.lit(0))
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                            nan.cast("bigint").alias("nan_count"))
                       .select(F.lit(name).alias("table_name"), "row_count", "nan_count"))
    return union_sources(parts)


# ---------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame

def billing_tied_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolments lost from the billing summary because their highest average ticket is tied."""
    return tied_billing_groups(A.billing_summary(spark, source_dir))


def engagement_repeated_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-campus engagement keys dropped because they are listed more than once."""
    engagement = read_table(spark, source_dir, "engagement", keep_nan=True)
    return repeated_engagement_keys(engagement)


def scholarship_semester_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolments whose scholarships span several semesters and so repeat in the profile."""
    return semester_fanout(A.scholarship_status(spark, source_dir))


def enrolments_without_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolments that get no billing columns in the profile, with the reason."""
    return enrolments_lacking_billing(read_table(spark, source_dir, "enrolments"),
                                      read_table(spark, source_dir, "billing"))


def enrolments_unknown_unit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolments no campus report counts because their campus is missing or unnamed."""
    return enrolments_without_unit(read_table(spark, source_dir, "enrolments"),
                                   read_table(spark, source_dir, "units"))


def calls_unmatched_contacts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Caller ids with calls that match no enrolled student's tax id."""
    return unmatched_callers(read_table(spark, source_dir, "calls"),
                             read_table(spark, source_dir, "enrolments"))


def queue_match_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each queue's calls whose caller id matches an enrolled tax id."""
    return match_rate_per_queue(read_table(spark, source_dir, "calls"),
                                read_table(spark, source_dir, "enrolments"))


def blank_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and blank counts of the join keys that could pair unrelated people."""
    conformed = R.graduates_conformed(spark, source_dir)
    registry = R.registry_table(spark, source_dir)
    snap = R.snapshot_of(spark, source_dir)
    return key_quality([
        ("enrolments", "tax_id", read_table(spark, source_dir, "enrolments")),
        ("calls", "contact_id", read_table(spark, source_dir, "calls")),
        ("graduates_conformed", "reg_no", conformed),
        ("graduates_conformed", "tax_id", conformed),
        ("graduates_conformed", "remote_key", conformed),
        ("registry", "reg_no", registry),
        ("registry", "tax_id", registry),
        ("remote_snapshot", "tax_id", snap),
        ("remote_snapshot", "remote_key", snap),
    ])


def numeric_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact summary statistics of the engagement numeric columns."""
    return profile(read_table(spark, source_dir, "engagement"), PROFILED_ENGAGEMENT)


def numeric_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of the engagement numeric columns with approximate quartiles."""
    return profile_approx(read_table(spark, source_dir, "engagement"), PROFILED_ENGAGEMENT)


def approx_distinct(column, lg_k: int = APPROX_LG_K):
    """Distinct estimate from a DataSketches HLL sketch (NULLs ignored).

    Below a few thousand values the sketch keeps exact hash coupons, so small
    groups are counted exactly; above, the relative standard error is
    1.04 / sqrt(2**lg_k), 0.8% at lg_k = 14, which puts 5% at six
    deviations. Sketches are combined map-side and hold at most 2**lg_k
    registers per group, whatever the group's size.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_distinct_students_per_unit(spark: SparkSession, source_dir: str,
                                      lg_k: int = APPROX_LG_K) -> DataFrame:
    """Estimated distinct students per campus; a student enrolled at two
    campuses counts at each."""
    clean = A.enrolments_clean(spark, source_dir).select("student_id", "unit_id")
    units = read_table(spark, source_dir, "units").select("unit_id", "unit_name")
    joined = clean.join(units, "unit_id", "inner") \
        .where(F.col("unit_name").isNotNull())
    return joined.groupBy("unit_name").agg(
        approx_distinct("student_id", lg_k).alias("distinct_students"))


def approx_distinct_callers_per_day(spark: SparkSession, source_dir: str,
                                    lg_k: int = APPROX_LG_K) -> DataFrame:
    """Estimated distinct callers (other than NULL and '') per day and queue."""
    calls = read_table(spark, source_dir, "calls")
    caller = F.when(F.col("contact_id") != "", F.col("contact_id"))
    return (calls.groupBy(F.to_date("started_at").alias("day"), "queue")
                 .agg(approx_distinct(caller, lg_k).alias("distinct_callers")))


def source_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read every raw source with its declared schema (failing on a missing
    or mistyped column) and report rows and NaN values turned into NULL."""
    tables = {name: read_table(spark, source_dir, name, keep_nan=True) for name in SOURCES}
    return ingest_report(tables)
