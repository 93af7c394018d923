"""Student analytics: from raw sources to enrolment profiles and campus reports.

Plan shape (one lazy plan per report):

* calls are reduced to one row per caller before any join;
* scholarships, billing and engagement are reduced to one row per enrolment
  (student_id, course_id) and joined on that key, so the enrolment side is
  hash-partitioned once and the three joins share that partitioning;
* the campus dimension is small and fixed; it is broadcast after counting
  its rows, never shuffled against the enrolment side;
* campus measures are one ``groupBy().agg`` of built-in aggregates, which
  Spark splits into map-side partial and final steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions import rules
from campusflow.functions.scalars import canonical_int, fill_missing, safe_ratio
from campusflow.operators.aggregates import category_counts, category_shares, \
    group_measures, ratio_of_sums, sum_per_distinct
from campusflow.operators.joins import left_join_named
from campusflow.operators.relational import assign_buckets, drop_blank, flag_targets
from campusflow.operators.windows import keep_strict_top, keep_unique_keys, rank_average
from campusflow.sources.schemas import ANALYTICS_SOURCES, ENGAGEMENT_FLAGS
from campusflow.session import shared_dir
from campusflow.sinks.files import materialize, write_report
from campusflow.sources.tables import read_table, read_tables

ENROLMENT_KEY = ("student_id", "course_id")

# The two campuses of the advisor pilot, by exact marketing name.
PILOT_UNITS = ("[Aurora] - VALE DO SOL/SP", "[Horizonte] - SERRA ALTA/MG - CENTRO")
ADVISORS = 3
ADVISOR_SEED = "2020.1"
DUE_MONTH = 7

PROFILE_COLUMNS = (
    "student_id", "course_id", "tax_id", "unit_id", "term", "course_terms", "call_count",
    "semester", "scholarship_pct", "scholarship_status", "funding", "semester_ticket",
    "avg_ticket", "paid_count", "unpaid_count", "valid_count", "payment_status", "unit_name",
    *ENGAGEMENT_FLAGS, "stage", "funding_class")

BILLING_COLUMNS = ("student_id", "course_id", "funding", "semester_ticket", "avg_ticket",
                   "paid_count", "unpaid_count", "valid_count", "payment_status")


# ---------------------------------------------------------------------------
# Student-level building blocks

def clean_enrolments(enrolments: DataFrame) -> DataFrame:
    """Enrolments without an empty tax id; NULL tax ids and repeats stay."""
    return drop_blank(enrolments, "tax_id")


def count_calls_per_contact(calls: DataFrame) -> DataFrame:
    """Distinct calls per caller id as typed (NULL and '' left out).

    count_distinct becomes two aggregations: a map-side de-duplication of
    (contact_id, call_id), shuffled on both columns so a placeholder caller
    spreads over all partitions, then a partial count per contact.
    """
    valid = calls.where(F.col("contact_id").isNotNull() & (F.col("contact_id") != ""))
    return (valid.groupBy("contact_id")
                 .agg(F.count_distinct("call_id").cast("bigint").alias("call_count")))


def summarise_scholarships(scholarships: DataFrame) -> DataFrame:
    """Percentage and status per (semester, student_id, course_id).

    pct sums over every row (grants in one month add up) and is divided by
    the number of distinct billed months; no month gives a NULL percentage.
    """
    grouped = sum_per_distinct(scholarships, ("semester", *ENROLMENT_KEY), "pct", "bill_month",
                               sum_name="pct_sum", count_name="months")
    return grouped.select(
        "semester", *ENROLMENT_KEY,
        safe_ratio("pct_sum", "months").alias("scholarship_pct"),
        rules.scholarship_status("pct_sum", "months").alias("scholarship_status"))


def flag_instalments(billing: DataFrame) -> DataFrame:
    """Add valid, paid, unpaid and clean_amount to each instalment."""
    valid = rules.valid_instalment()
    paid = rules.paid_flag(valid)
    return billing.withColumns({
        "valid": valid,
        "paid": paid,
        "unpaid": rules.unpaid_flag(valid, paid),
        "clean_amount": rules.mask_amount(valid),
    })


def instalment_flag_table(billing: DataFrame) -> DataFrame:
    """One row per instalment with its validity, paid and unpaid flags and cleaned amount."""
    return flag_instalments(billing).select("instalment_id", "valid", "paid", "unpaid",
                                            "clean_amount")


def summarise_billing(billing: DataFrame, due_month: int = DUE_MONTH) -> DataFrame:
    """Billing of one due month per (student_id, course_id, funding).

    The month and NULL-funding filters are pushed into the Parquet scan.
    """
    rows = flag_instalments(
        billing.where((F.col("due_month") == due_month) & F.col("funding").isNotNull()))
    summary = rows.groupBy(*ENROLMENT_KEY, "funding").agg(
        F.coalesce(F.sum("clean_amount"), F.lit(0)).cast("decimal(22,2)")
         .alias("semester_ticket"),
        F.sum("paid").cast("bigint").alias("paid_count"),
        F.sum("unpaid").cast("bigint").alias("unpaid_count"),
        F.sum("valid").cast("bigint").alias("valid_count"))
    return summary.select(
        *ENROLMENT_KEY, "funding", "semester_ticket",
        safe_ratio("semester_ticket", "valid_count").alias("avg_ticket"),
        "paid_count", "unpaid_count", "valid_count",
        rules.payment_status("paid_count", "unpaid_count", "valid_count")
             .alias("payment_status"))


def rank_billing_groups(summary: DataFrame) -> DataFrame:
    """Average-method rank of each funding group within its enrolment by
    average ticket (NULL taken as 0), highest first. An enrolment has at most
    one group per funding type, so each window partition is small."""
    filled = summary.withColumn("avg_ticket", fill_missing("avg_ticket", 0.0))
    return rank_average(filled, ENROLMENT_KEY, "avg_ticket", name="ticket_rank")


def strict_top_billing(summary: DataFrame) -> DataFrame:
    """One billing row per enrolment: the strictly highest average ticket;
    an enrolment whose highest value is tied keeps no row."""
    filled = summary.withColumn("avg_ticket", fill_missing("avg_ticket", 0.0))
    return keep_strict_top(filled, ENROLMENT_KEY, "avg_ticket").select(*BILLING_COLUMNS)


def on_campus_engagement(engagement: DataFrame) -> DataFrame:
    """On-campus engagement flags, keeping keys listed exactly once."""
    on_campus = engagement.where(F.col("modality") == "Presencial").select(
        "student_id", "course_code", *ENGAGEMENT_FLAGS)
    return keep_unique_keys(on_campus, ("student_id", "course_code"))


def stage_enrolments(enrolments_clean: DataFrame) -> DataFrame:
    """Each clean enrolment with its course stage."""
    return enrolments_clean.select(*ENROLMENT_KEY, "term", "course_terms",
                                   rules.course_stage().alias("stage"))


def calls_for_enrolments(enrolments_clean: DataFrame, calls_per_contact: DataFrame) -> DataFrame:
    """Each enrolment with its tax id's call count (exact text match)."""
    joined = left_join_named(enrolments_clean, calls_per_contact, "tax_id", "contact_id")
    return joined.select(*ENROLMENT_KEY, "tax_id", "call_count")


def build_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Each enrolment enriched with calls, scholarship, billing, campus and
    engagement, with stage and funding class.

    Every enrolment row stays; an enrolment with grants in two semesters
    yields two rows. The engagement course code is text; it is matched
    through its canonical integer so that all three enrolment-keyed joins
    use the same (student_id, course_id) partitioning.
    """
    enrolments = clean_enrolments(tables["enrolments"]).select(
        *ENROLMENT_KEY, "tax_id", "unit_id", "term", "course_terms")
    scholarships = summarise_scholarships(tables["scholarships"])
    billing = strict_top_billing(summarise_billing(tables["billing"]))
    engagement = on_campus_engagement(tables["engagement"])
    engagement = (engagement.withColumn("course_id", canonical_int("course_code"))
                            .where(F.col("course_id").isNotNull())
                            .select(*ENROLMENT_KEY, *ENGAGEMENT_FLAGS))
    calls = count_calls_per_contact(tables["calls"])
    units = tables["units"].select("unit_id", "unit_name")

    # Calls first: NULL tax ids bypass that join; then one shuffle on the
    # enrolment key serves the three enrolment-keyed joins.
    profile = (left_join_named(enrolments, calls, "tax_id", "contact_id")
               .join(scholarships, list(ENROLMENT_KEY), "left")
               .join(billing, list(ENROLMENT_KEY), "left")
               .join(engagement, list(ENROLMENT_KEY), "left"))
    profile = profile.join(units, "unit_id", "left")
    profile = profile.withColumns({
        "stage": rules.course_stage(),
        "funding_class": rules.funding_class(),
    })
    return profile.select(*PROFILE_COLUMNS)


# ---------------------------------------------------------------------------
# Campus reports

SCORECARD_MEASURES = (
    "student_count", "avg_ticket", "call_rate",
    "n_full_scholarship", "n_fies", "n_pep", "n_paying",
    "share_full_scholarship", "share_fies", "share_pep", "share_paying",
    "n_calouro", "n_veterano", "n_formando", "n_formado",
    "share_calouro", "share_veterano", "share_formando", "share_formado",
    "paid_share")

_FUNDING_NAMES = dict(zip(rules.FUNDING_CLASSES, ("full_scholarship", "fies", "pep", "paying")))
_STAGE_NAMES = {stage: stage.lower() for stage in rules.STAGES}


def scorecard_measures(profile: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The twenty campus measures over profile rows, per ``keys``.

    Counts are of rows with a student id (rows, not distinct people); the
    mean ticket skips NULLs; call_rate treats missing calls as 0; the paid
    share is paid over valid instalments. All twenty are one aggregate.
    """
    grouped = profile.groupBy(*keys).agg(
        *group_measures("student_id", "avg_ticket", "call_count"),
        *category_counts("funding_class", _FUNDING_NAMES),
        *category_shares("funding_class", _FUNDING_NAMES),
        *category_counts("stage", _STAGE_NAMES),
        *category_shares("stage", _STAGE_NAMES),
        ratio_of_sums("paid_count", "valid_count").alias("paid_share"))
    return grouped.select(*keys, F.col("student_count").cast("bigint"),
                          *SCORECARD_MEASURES[1:])


def score_units(profile: DataFrame) -> DataFrame:
    """Twenty measures per campus marketing name (exact text; NULL left out)."""
    return scorecard_measures(profile.where(F.col("unit_name").isNotNull()), ["unit_name"])


def select_pilot_students(profile: DataFrame, pilots: Sequence[str] = PILOT_UNITS,
                          advisors: int = ADVISORS, seed: str = ADVISOR_SEED) -> DataFrame:
    """Profile rows of the pilot campuses, flagged, each with an advisor
    1..n drawn from a seeded hash of the row's identity. The draw does not
    depend on partitioning or order, so reruns assign the same advisors."""
    flagged = flag_targets(profile, "unit_name", pilots, flag="flag_target")
    return assign_buckets(flagged, ("student_id", "course_id", "semester"), n=advisors,
                          seed=seed, name="advisor")


def advisor_measures(pilot_students: DataFrame) -> DataFrame:
    """The campus measures per pilot campus and advisor."""
    return scorecard_measures(pilot_students, ["unit_name", "advisor"])


def flag_pilot_units(scorecard: DataFrame, pilots: Sequence[str] = PILOT_UNITS) -> DataFrame:
    """Scorecard rows of the pilot campuses (exact names), flagged as targets."""
    return flag_targets(scorecard, "unit_name", pilots, flag="flag_target")


def graduated_rows(profile: DataFrame) -> DataFrame:
    """Profile rows already past their course length."""
    return profile.where(F.col("stage") == "FORMADO")


def call_rate_per_unit(enrolments: DataFrame, calls: DataFrame, units: DataFrame) -> DataFrame:
    """Calls per enrolled student for each campus."""
    per_enrolment = clean_enrolments(enrolments).select("tax_id", "unit_id", "student_id")
    cpc = count_calls_per_contact(calls)
    joined = left_join_named(per_enrolment, cpc, "tax_id", "contact_id")
    joined = joined.join(units.select("unit_id", "unit_name"), "unit_id", "left") \
        .where(F.col("unit_name").isNotNull())
    grouped = joined.groupBy("unit_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("student_count"),
        F.coalesce(F.sum("call_count"), F.lit(0)).cast("bigint").alias("total_calls"))
    return grouped.withColumn("call_rate", safe_ratio("total_calls", "student_count"))


def count_by_payment_status(profile: DataFrame) -> DataFrame:
    """Profile rows per campus and payment status (NULL status is its own group)."""
    return (profile.where(F.col("unit_name").isNotNull())
                   .groupBy("unit_name", "payment_status")
                   .agg(F.count(F.lit(1)).cast("bigint").alias("student_count")))


def stage_funding_matrix(profile: DataFrame) -> DataFrame:
    """Profile rows per campus, course stage and funding class."""
    return (profile.where(F.col("unit_name").isNotNull())
                   .groupBy("unit_name", "stage", "funding_class")
                   .agg(F.count(F.lit(1)).cast("bigint").alias("student_count")))


def distinct_students(scholarship_status: DataFrame) -> DataFrame:
    """Distinct students holding any scholarship group."""
    return scholarship_status.agg(
        F.count_distinct("student_id").cast("bigint").alias("student_count"))


def rank_callers(calls_per_contact: DataFrame, k: int = 20) -> DataFrame:
    """The k callers with most calls, ties by contact id (binary order).

    ``orderBy().limit()`` plans as a TakeOrderedAndProject: each partition
    keeps its own top k and only those reach the final merge."""
    top = calls_per_contact.orderBy(F.col("call_count").desc(), F.col("contact_id").asc()) \
                           .limit(k)
    # k rows at most: numbering them needs no partitioned window.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("call_count").desc(), F.col("contact_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "contact_id", "call_count")


# ---------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame

def _analytics_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, source_dir, ANALYTICS_SOURCES)


def enrolment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each enrolment enriched from all six analytics sources."""
    return build_profile(_analytics_tables(spark, source_dir))


def enrolments_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolments without an empty tax id: the base of every student-level report."""
    return clean_enrolments(read_table(spark, source_dir, "enrolments"))


def calls_per_contact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct calls per caller id as typed by the contact centre."""
    return count_calls_per_contact(read_table(spark, source_dir, "calls"))


def scholarship_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scholarship percentage and full-scholarship status per semester and enrolment."""
    return summarise_scholarships(read_table(spark, source_dir, "scholarships"))


def instalment_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity, paid and unpaid flags and cleaned amount of each instalment."""
    return instalment_flag_table(read_table(spark, source_dir, "billing"))


def billing_summary(spark: SparkSession, source_dir: str, due_month: int = DUE_MONTH
                    ) -> DataFrame:
    """Billing of the due month per enrolment and funding type, with payment status."""
    return summarise_billing(read_table(spark, source_dir, "billing"), due_month)


def billing_rank_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank of each funding group within its enrolment by average ticket,
    ties sharing their mean position."""
    ranked = rank_billing_groups(billing_summary(spark, source_dir))
    return ranked.select(*ENROLMENT_KEY, "funding", "avg_ticket", "ticket_rank")


def billing_strict_top(spark: SparkSession, source_dir: str) -> DataFrame:
    """One billing row per enrolment: the funding group with the strictly highest average ticket."""
    return strict_top_billing(billing_summary(spark, source_dir))


def engagement_on_campus(spark: SparkSession, source_dir: str) -> DataFrame:
    """On-campus engagement flags per student and course, for keys listed once."""
    return on_campus_engagement(read_table(spark, source_dir, "engagement"))


def course_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Course stage of each clean enrolment from its term over its course length."""
    return stage_enrolments(enrolments_clean(spark, source_dir))


def calls_per_enrolment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each clean enrolment with the calls made from its tax id."""
    return calls_for_enrolments(enrolments_clean(spark, source_dir),
                                calls_per_contact(spark, source_dir))


def write_and_return(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None,
            order_by: list[str] | None = None) -> DataFrame:
    """Write a report over the previous one and return it.

    The report is computed once into a private checkpoint; the write and the
    returned DataFrame both read that, so the inputs are not recomputed and
    a later run replacing the report folder never pulls files from under a
    DataFrame handed out earlier.
    """
    path = f"{(output_dir or shared_dir(spark) + '/reports').rstrip('/')}/{name}"
    done = materialize(df)
    write_report(done, path, order_by=order_by)
    return done.orderBy(*order_by) if order_by else done


def unit_scorecard(spark: SparkSession, source_dir: str,
                   output_dir: str | None = None) -> DataFrame:
    """Twenty measures per campus, written in ascending campus order over
    the previous report."""
    return write_and_return(spark, score_units(enrolment_profile(spark, source_dir)), "unit_scorecard",
                   output_dir, order_by=["unit_name"])


def pilot_students(spark: SparkSession, source_dir: str,
                   output_dir: str | None = None) -> DataFrame:
    """Pilot-campus enrolments with their advisor, written as a report."""
    return write_and_return(spark, select_pilot_students(enrolment_profile(spark, source_dir)),
                   "pilot_students", output_dir)


def advisor_portfolios(spark: SparkSession, source_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """Campus measures per pilot campus and advisor (the pilot students are
    written too), written in (unit_name, advisor) order."""
    pilots = pilot_students(spark, source_dir, output_dir)
    return write_and_return(spark, advisor_measures(pilots), "advisor_portfolios", output_dir,
                   order_by=["unit_name", "advisor"])


def pilot_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scorecard rows of the two pilot campuses, flagged as targets."""
    return flag_pilot_units(score_units(enrolment_profile(spark, source_dir)))


def unit_call_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls per enrolled student for each campus."""
    t = read_tables(spark, source_dir, ("enrolments", "calls", "units"))
    return call_rate_per_unit(t["enrolments"], t["calls"], t["units"])


def graduated_students_export(spark: SparkSession, source_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Profile rows past their course length, written over the previous
    export."""
    return write_and_return(spark, graduated_rows(enrolment_profile(spark, source_dir)),
                   "graduated_students_export", output_dir)


def distinct_scholarship_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many distinct students hold a scholarship group."""
    return distinct_students(scholarship_status(spark, source_dir))


def unit_payment_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolments per campus and payment status, to compare arrears between campuses."""
    return count_by_payment_status(enrolment_profile(spark, source_dir))


def unit_stage_funding_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolments per campus, course stage and funding class."""
    return stage_funding_matrix(enrolment_profile(spark, source_dir))


def top_callers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k callers with the most calls, to spot placeholders and heavy callers."""
    return rank_callers(calls_per_contact(spark, source_dir), k)


def student_engagement_lookup(spark: SparkSession, source_dir: str,
                              student_id: int | None = None) -> DataFrame:
    """All engagement rows of one student (NaN attendance read as NULL).

    Without a student id, the student with the most engagement rows is
    looked up (smallest id on ties), which is the usual case to inspect.
    """
    engagement = read_table(spark, source_dir, "engagement")
    if student_id is None:
        busiest = (engagement.groupBy("student_id").count()
                             .orderBy(F.col("count").desc(), F.col("student_id")).limit(1))
        return engagement.join(busiest.select("student_id"), "student_id", "left_semi")
    return engagement.where(F.col("student_id") == F.lit(student_id))
