"""Repeated reads of the remote tables: are they whole, and what changed between them.

A read is a run of page requests while the table goes on changing, so a page
can skip or repeat records. The service reports its number of records with
every page; a run counts as complete only if that number never moved and is
the number of distinct records read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.session import shared_dir
from campusflow.sinks.files import materialize, write_report
from campusflow.sources.remote import parse_pages
from campusflow.sources.schemas import REMOTE_READS
from campusflow.sources.tables import read_table

RUN = ("table_id", "run_id")
TOTAL_HEADER = "x-total-count"


def header_total(headers) -> F.Column:
    """The record total that a response reports. NULL if its header is absent,
    given with different values or not a plain number."""
    named = F.filter(headers, lambda h: F.lower(h["name"]) == TOTAL_HEADER)
    values = F.array_distinct(F.transform(named, lambda h: h["value"]))
    value = F.when(F.size(values) == 1, F.get(values, F.lit(0)))
    return F.when(value.rlike(r"^[0-9]+\z"), value.try_cast("bigint"))


def read_records(reads: DataFrame) -> DataFrame:
    """Every element with a record id of every accepted response."""
    accepted = parse_pages(reads).where("accepted")
    elements = accepted.select(*RUN, "requested_at", "request_id", F.posexplode("result").alias("position", "r"))
    return elements.where(F.col("r.sys_id").isNotNull()).select(
        *RUN, "requested_at", "request_id", "position", F.col("r.sys_id").alias("record_id"),
        F.col("r.u_ra").alias("remote_key"), F.col("r.u_cpf").alias("tax_id"),
        F.col("r.u_data_colacao_digital").alias("ceremony_date"))


def audit_reads(reads: DataFrame) -> DataFrame:
    """One row per run: its requests, the records read, the total reported and
    whether the two agree. A run without a usable total is never complete, and
    an empty table is complete only if the service says 0."""
    requests = parse_pages(reads).withColumn("total", header_total("headers"))
    total = F.when(F.col("accepted"), F.col("total"))
    runs = requests.groupBy(*RUN).agg(
        F.min("requested_at").alias("started_at"), F.count(F.lit(1)).alias("request_count"),
        F.count_if("accepted").alias("accepted_count"), F.count(total).alias("totals"),
        F.min(total).alias("least"), F.max(total).alias("most"))
    # Records are counted per id first, so a large run spreads over the tasks.
    records = read_records(reads).groupBy(*RUN, "record_id").agg(F.count(F.lit(1)).alias("copies")) \
        .groupBy(*RUN).agg(F.count(F.lit(1)).alias("record_count"), F.sum("copies").alias("elements"))
    known = (F.col("totals") == F.col("accepted_count")) & (F.col("least") == F.col("most"))
    out = runs.join(records, list(RUN), "left").fillna(0, ["record_count", "elements"]) \
        .withColumn("reported_total", F.when(known, F.col("least")))
    return out.select(
        *RUN, "started_at", "request_count", (F.col("request_count") - F.col("accepted_count")).alias("failed_count"),
        "record_count", (F.col("elements") - F.col("record_count")).alias("repeated_count"), "reported_total",
        F.coalesce(F.col("reported_total") == F.col("record_count"), F.lit(False)).alias("complete"))


def change_history(reads: DataFrame, audit: DataFrame) -> DataFrame:
    """One row for each unbroken series of complete runs that found a record in
    the same state. Incomplete runs neither end nor start a series."""
    in_order = Window.partitionBy("table_id").orderBy("started_at", "run_id")
    runs = audit.where("complete").select(
        *RUN, "started_at", F.row_number().over(in_order).alias("nth"),
        F.lead("started_at").over(in_order).alias("next_start"))
    state = F.struct("remote_key", "tax_id", "ceremony_date")
    found = read_records(reads).groupBy(*RUN, "record_id").agg(
        F.max_by(state, F.struct("requested_at", "request_id", "position")).alias("state"))
    found = found.join(runs, list(RUN))

    own = Window.partitionBy("table_id", "record_id").orderBy("nth")
    goes_on = (F.lag("nth").over(own) == F.col("nth") - 1) & F.lag("state").over(own).eqNullSafe(F.col("state"))
    marked = found.withColumn("starts", F.when(goes_on, 0).otherwise(1)) \
                  .withColumn("series", F.sum("starts").over(own))
    first, last = (f(F.struct("nth", "run_id", "started_at", "next_start", "state")) for f in (F.min, F.max))
    series = marked.groupBy("table_id", "record_id", "series").agg(first.alias("first"), last.alias("last"))
    return series.select("table_id", "record_id", F.col("first.run_id").alias("first_run_id"), "first.state.*",
                         F.col("first.started_at").alias("valid_from"), F.col("last.next_start").alias("valid_to"))


def remote_read_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every read of a remote table against the record total the service reported."""
    return audit_reads(read_table(spark, source_dir, "remote_reads", REMOTE_READS))


def remote_change_history(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """When each remote record appeared, changed and vanished. Incomplete runs
    are set aside and reported in the quarantine folder."""
    reads = read_table(spark, source_dir, "remote_reads", REMOTE_READS)
    audit = materialize(audit_reads(reads))
    out = (output_dir or f"{shared_dir(spark)}/reconciliation").rstrip("/")
    write_report(audit.where(~F.col("complete")), f"{out}/quarantine/incomplete_reads")
    return change_history(reads, audit)
