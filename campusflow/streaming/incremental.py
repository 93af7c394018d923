"""Incremental merges into stored tables.

Two stored tables are kept current from batches instead of being rebuilt
from scratch:

* the billing summary, from batches of instalments that may split the
  billing table in any way and order;
* the remote snapshot, from page fetches newer than the last one taken.

A stored table is a series of complete versions, ``state/version=N``, plus
a small log with one row per merged batch (batch id, version written, and
for fetches the latest fetch time taken). A merge writes version N+1 in one
Spark job and only then appends its log row, so a merge interrupted at any
point is simply redone: the new version folder is overwritten with the same
rows and no batch is counted twice. A batch id already in the log is
ignored. Old versions stay readable until cleaned up by the owner.

The billing summary's state keeps additive partial sums per key (ticket
sum, paid, unpaid and valid counts), so merging a batch is a union with the
batch's own partial sums followed by one ``groupBy``; the averages and the
payment status are derived when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions import rules
from campusflow.functions.scalars import safe_ratio
from campusflow.plans.analytics import BILLING_COLUMNS, DUE_MONTH, ENROLMENT_KEY, \
    flag_instalments
from campusflow.sinks.files import exists
from campusflow.sources import remote

SUMMARY_KEY = (*ENROLMENT_KEY, "funding")
LOG_SCHEMA = "batch_id string, version bigint, watermark timestamp_ntz"


# ---------------------------------------------------------------------------
# Versioned state

def _log(spark: SparkSession, store: str) -> DataFrame:
    path = f"{store}/log"
    if not exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def _log_head(spark: SparkSession, store: str):
    """(latest version, latest watermark); one aggregated row."""
    row = _log(spark, store).agg(F.max("version").alias("v"),
                                 F.max("watermark").alias("w")).first()
    return (row["v"] or 0), row["w"]


def _merged(spark: SparkSession, store: str, batch_id: str) -> bool:
    return _log(spark, store).where(F.col("batch_id") == batch_id).limit(1).count() > 0


def _state(spark: SparkSession, store: str, version: int) -> DataFrame | None:
    if version == 0:
        return None
    return spark.read.parquet(f"{store}/state/version={version}")


def _commit(spark: SparkSession, store: str, batch_id: str, new_state: DataFrame,
            version: int, watermark=None) -> None:
    new_state.write.mode("overwrite").parquet(f"{store}/state/version={version}")
    spark.createDataFrame([(batch_id, version, watermark)], LOG_SCHEMA) \
         .write.mode("overwrite").parquet(f"{store}/log/batch={batch_id}")


# ---------------------------------------------------------------------------
# Billing summary

def _billing_partials(billing: DataFrame, due_month: int) -> DataFrame:
    rows = flag_instalments(
        billing.where((F.col("due_month") == due_month) & F.col("funding").isNotNull()))
    return rows.groupBy(*SUMMARY_KEY).agg(
        F.sum("clean_amount").cast("decimal(22,2)").alias("ticket_sum"),
        F.sum("paid").cast("bigint").alias("paid_count"),
        F.sum("unpaid").cast("bigint").alias("unpaid_count"),
        F.sum("valid").cast("bigint").alias("valid_count"))


def merge_billing_batch(spark: SparkSession, store: str, batch_id: str, billing: DataFrame,
                        due_month: int = DUE_MONTH) -> bool:
    """Merge one batch of instalments into the stored summary by key.
    Returns False when the batch was merged before (and does nothing)."""
    store = store.rstrip("/")
    if _merged(spark, store, batch_id):
        return False
    version, _ = _log_head(spark, store)
    batch = _billing_partials(billing, due_month)
    current = _state(spark, store, version)
    if current is not None:
        batch = current.unionByName(batch).groupBy(*SUMMARY_KEY).agg(
            F.sum("ticket_sum").cast("decimal(22,2)").alias("ticket_sum"),
            *[F.sum(c).cast("bigint").alias(c)
              for c in ("paid_count", "unpaid_count", "valid_count")])
    _commit(spark, store, batch_id, batch, version + 1)
    return True


def billing_summary_table(spark: SparkSession, store: str) -> DataFrame:
    """The stored billing summary as of the last merged batch."""
    store = store.rstrip("/")
    version, _ = _log_head(spark, store)
    state = _state(spark, store, version)
    if state is None:
        return spark.createDataFrame(
            [], "student_id bigint, course_id int, funding string, semester_ticket "
                "decimal(22,2), avg_ticket double, paid_count bigint, unpaid_count bigint, "
                "valid_count bigint, payment_status string")
    return state.select(
        *SUMMARY_KEY,
        F.coalesce("ticket_sum", F.lit(0)).cast("decimal(22,2)").alias("semester_ticket"),
        safe_ratio(F.coalesce("ticket_sum", F.lit(0)), "valid_count").alias("avg_ticket"),
        "paid_count", "unpaid_count", "valid_count",
        rules.payment_status("paid_count", "unpaid_count", "valid_count")
             .alias("payment_status")).select(*BILLING_COLUMNS)


# ---------------------------------------------------------------------------
# Remote snapshot

def refresh_remote_snapshot(spark: SparkSession, store: str, pages: DataFrame,
                            run_id: str) -> int:
    """Take the fetches later than any fetch already taken, and merge their
    accepted records into the stored snapshot by record id, a later fetch
    replacing an earlier one. Returns the number of new fetches taken (0
    leaves the table unchanged)."""
    store = store.rstrip("/")
    if _merged(spark, store, run_id):
        return 0
    version, watermark = _log_head(spark, store)
    fresh = pages if watermark is None else pages.where(F.col("fetched_at") > F.lit(watermark))
    taken = fresh.agg(F.count(F.lit(1)).alias("n"), F.max("fetched_at").alias("w")).first()
    if not taken["n"]:
        return 0
    incoming = remote.snapshot(fresh)
    current = _state(spark, store, version)
    if current is not None:
        incoming = remote.merge_snapshots(current, incoming)
    _commit(spark, store, run_id, incoming, version + 1, taken["w"])
    return taken["n"]


def remote_snapshot_table(spark: SparkSession, store: str) -> DataFrame:
    store = store.rstrip("/")
    version, _ = _log_head(spark, store)
    state = _state(spark, store, version)
    if state is None:
        return spark.createDataFrame(
            [], "record_id string, remote_key string, tax_id string, ceremony_date string, "
                "created_at timestamp_ntz, course_code string, course_name string, hub string")
    return state.select(*remote.SNAPSHOT_COLUMNS)
