"""Reports on the contact centre's calls: load, payments after calls, caller ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.functions.scalars import is_white
from campusflow.plans.analytics import flag_instalments
from campusflow.plans.identities import PLACEHOLDER_TAX_ID
from campusflow.session import shared_dir
from campusflow.sinks.files import materialize, write_report
from campusflow.sources.tables import read_table

HOUR = 3_600_000_000  # microseconds


def _micros(at: Column) -> Column:
    """Microseconds since 1970 of a time without zone, whatever the session's."""
    seconds = F.unix_date(at.cast("date")).cast("bigint") * 86_400 + F.hour(at) * 3_600 + F.minute(at) * 60
    return seconds * 1_000_000 + (F.lit(1_000_000) * F.date_part(F.lit("SECOND"), at)).cast("bigint")


def hourly_load(calls: DataFrame) -> DataFrame:
    """Calls in progress per queue and clock hour, average and peak.

    Each call is cut at the hours it touches. Its parts give +1 where they begin
    and -1 where they end; these are summed per instant before any shuffle, so a
    busy queue costs at most one row per instant of an hour, and a running sum
    gives the calls in progress. A call that ends as another begins does not
    overlap it. Redelivered calls count once."""
    once = calls.groupBy("call_id").agg(F.first(F.struct("queue", "started_at", "duration_s")).alias("c")).select("c.*")
    begin = _micros(F.col("started_at"))
    spans = once.where("duration_s > 0").select("queue", begin.alias("begin"), (begin + F.col("duration_s").cast("bigint") * 1_000_000).alias("end"))
    hours = F.sequence(F.expr(f"begin div {HOUR}"), F.expr(f"(end - 1) div {HOUR}"))
    parts = spans.withColumn("hour", F.explode(hours)).select(
        "queue", "hour", F.greatest("begin", F.col("hour") * HOUR).alias("begin"), F.least("end", (F.col("hour") + 1) * HOUR).alias("end"))
    events = parts.select("queue", "hour", F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("begin")).alias("busy")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("bigint").alias("busy")))).alias("e")).select("queue", "hour", "e.*")
    instants = events.groupBy("queue", "hour", "at").agg(F.sum("change").alias("change"), F.sum("busy").alias("busy"))
    running = F.sum("change").over(Window.partitionBy("queue", "hour").orderBy("at"))
    return instants.withColumn("calls", running).groupBy("queue", "hour").agg(
        F.max("calls").alias("peak_calls"), (F.sum("busy") / HOUR).alias("mean_calls")).select(
        F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, CAST(hour AS INT))").alias("hour"), "queue", "peak_calls", "mean_calls")


def late_payments(billing: DataFrame, enrolments: DataFrame, calls: DataFrame) -> DataFrame:
    """Each valid instalment paid after its due date, with the number of calls
    that its student made while it was overdue, and the last of them."""
    late = flag_instalments(billing).where((F.col("valid") == 1) & (F.col("paid_at").cast("date") > F.col("due_date"))) \
        .select("instalment_id", "student_id", "amount", "due_date", "paid_at")
    known = ~is_white("tax_id") & (F.col("tax_id") != PLACEHOLDER_TAX_ID)
    callers = enrolments.where(known).select("student_id", F.col("tax_id").alias("contact_id")).distinct()
    made = calls.groupBy("call_id").agg(F.first(F.struct("contact_id", "started_at", "queue")).alias("c")).select("call_id", "c.*")
    overdue = (F.col("started_at").cast("date") > F.col("due_date")) & (F.col("started_at") <= F.col("paid_at"))
    # One row per call and instalment of its caller. A tax id shared by several
    # students, or several of one student, never counts a call twice.
    found = late.join(callers, "student_id").join(made, "contact_id").where(overdue).groupBy("instalment_id").agg(
        F.count(F.lit(1)).alias("call_count"), F.max(F.struct("started_at", "call_id", "queue")).alias("last"))
    return late.join(found, "instalment_id", "left").select(
        "instalment_id", "student_id", "amount", F.coalesce("call_count", F.lit(0)).cast("bigint").alias("call_count"),
        F.col("last.call_id").alias("call_id"), F.col("last.queue").alias("queue"))


def _without(text: Column, at: Column) -> Column:
    return F.concat(F.substring(text, F.lit(1), at - 1), F.substring(text, at + 1, F.length(text)))


def repair_caller_ids(calls: DataFrame, enrolments: DataFrame) -> DataFrame:
    """For each caller id that is no enrolled tax id, the enrolled ids that its
    digits stand for exactly or after one typing error.

    Errors become equal keys, so hash joins find them: a replaced digit leaves
    the same rest at the same place, a digit too few or too many leaves one
    side equal to the other without a digit, and swapped neighbours are tried
    on the typed side."""
    enrolled = enrolments.where(F.col("tax_id").rlike(r"^[0-9]{11}\z") & (F.col("tax_id") != PLACEHOLDER_TAX_ID)).select("tax_id").distinct()
    typed = calls.where(F.col("contact_id").rlike("[0-9]")).groupBy("contact_id").agg(F.count_distinct("call_id").alias("call_count"))
    typed = typed.join(enrolled, F.col("contact_id") == F.col("tax_id"), "left_anti") \
        .withColumn("digits", F.regexp_replace("contact_id", "[^0-9]", "")).where(F.col("digits") != PLACEHOLDER_TAX_ID)

    def keys(text: Column, own: str, longer: str) -> Column:
        """(errors, key) of a text: itself, then its rests."""
        places = F.sequence(F.lit(1), F.length(text))
        return F.concat(F.array(F.struct(F.lit(0).alias("errors"), text.alias("key"))),
                        F.transform(places, lambda i: F.struct(F.lit(1).alias("errors"), F.concat(F.lit(own), i.cast("string"), F.lit(":"), _without(text, i)).alias("key"))),
                        F.transform(places, lambda i: F.struct(F.lit(1).alias("errors"), F.concat(F.lit(longer), _without(text, i)).alias("key"))))

    digits = F.col("digits")
    swaps = F.transform(F.sequence(F.lit(1), F.length(digits) - 1), lambda i: F.struct(F.lit(1).alias("errors"), F.concat(
        F.lit("="), F.substring(digits, F.lit(1), i - 1), F.substring(digits, i + 1, F.lit(1)), F.substring(digits, i, F.lit(1)), F.substring(digits, i + 2, F.length(digits))).alias("key")))
    whole = lambda text, mark: F.array(F.struct(F.lit(1).alias("errors"), F.concat(F.lit(mark), text).alias("key")))
    none = F.array().cast("array<struct<errors:int,key:string>>")
    # '=' marks an enrolled id as it is, '-' one without a digit.
    theirs = F.concat(keys(F.col("tax_id"), "r", "-"), whole(F.col("tax_id"), "="))
    same_length, ours = F.length(digits) == 11, keys(digits, "r", "=")
    ours = F.when(same_length, F.concat(F.filter(ours, lambda k: ~k["key"].startswith("=")), swaps)) \
            .when(F.length(digits) == 12, F.filter(ours, lambda k: k["key"].startswith("="))) \
            .when(F.length(digits) == 10, whole(digits, "-")).otherwise(none)
    fits = typed.select("contact_id", F.explode(ours).alias("k")).select("contact_id", "k.*") \
        .join(enrolled.select("tax_id", F.explode(theirs).alias("k")).select("tax_id", "k.*"), ["errors", "key"]) \
        .groupBy("contact_id", "tax_id").agg(F.min("errors").alias("errors"))
    best = fits.groupBy("contact_id", "errors").agg(F.count(F.lit(1)).alias("candidate_count"), F.min("tax_id").alias("tax_id")) \
        .groupBy("contact_id").agg(F.min(F.struct("errors", "candidate_count", "tax_id")).alias("b")).select("contact_id", "b.*")
    return typed.join(best, "contact_id", "left").select(
        "contact_id", "call_count", "errors", F.coalesce("candidate_count", F.lit(0)).cast("bigint").alias("candidate_count"),
        F.when(F.col("candidate_count") == 1, F.col("tax_id")).alias("tax_id"))


def queue_hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls in progress per queue and hour, to size the advisor teams."""
    return hourly_load(read_table(spark, source_dir, "calls"))


def payments_after_calls(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Late payments credited to the last call before them. The number and
    amount of credited payments per queue are written as a report."""
    rows = materialize(late_payments(*[read_table(spark, source_dir, name) for name in ("billing", "enrolments", "calls")]))
    out = (output_dir or f"{shared_dir(spark)}/contact_centre").rstrip("/")
    write_report(rows.where("call_id IS NOT NULL").groupBy("queue").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount")), f"{out}/payments_per_queue")
    return rows


def caller_id_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """The enrolled student that each mistyped caller id stands for."""
    return repair_caller_ids(read_table(spark, source_dir, "calls"), read_table(spark, source_dir, "enrolments"))
