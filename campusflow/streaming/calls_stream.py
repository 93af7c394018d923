"""Call counts kept current while calls arrive as a stream.

Calls land as Parquet files in a landing folder and are read with
``readStream`` against the declared schema. Each micro-batch stores its
calls in ``calls/batch_id=N``. Once the stream has read what has landed, the
calls of all new batches are compared together with those counted before, so
redelivered calls (same call_id) are caught however far apart their copies
arrive, and late calls still count. What the new calls change in the counts
goes to ``changes``, and the current table is the sum of the changes.

The work of a batch thus depends on its own calls only, however many came
before it, and all calls are gone through once per run and not once per
batch. They are a stored table and no state in executor memory, so their
number is not limited by it.

A batch re-run after a failure replaces its own calls, and changes hold only
once the log ``counted`` names them; progress is in the checkpoint folder
``progress``. Together this gives exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sinks.files import exists
from campusflow.sources.schemas import CALLS

LATE_AFTER_HOURS = 48


def read_call_stream(spark: SparkSession, landing_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CALLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def distinct_calls(batch: DataFrame, seen: DataFrame | None = None,
                   horizon: str | None = None) -> DataFrame:
    """The calls of each contact that are not among those seen. Without a
    horizon all calls seen are compared (exact for any delay); with one, copies
    arriving more than ``horizon`` after the first may count again, in exchange
    for reading only the calls since then."""
    keys = ["contact_id", "call_id"]
    valid = batch.where(F.col("contact_id").isNotNull() & (F.col("contact_id") != ""))
    calls = valid.groupBy(*keys).agg(F.min("ingested_at").alias("ingested_at"))
    if seen is None:
        return calls
    if horizon:
        earliest = batch.agg(F.min("ingested_at")).first()[0]
        seen = seen.where(F.col("ingested_at") >= F.lit(earliest) - F.expr(f"INTERVAL '{horizon}'"))
    again = seen.select(*keys).join(calls, keys, "left_semi")
    return calls.join(again, keys, "left_anti")


def contact_counts(calls: DataFrame) -> DataFrame:
    return calls.groupBy("contact_id").agg(F.count("call_id").cast("bigint").alias("call_count"))


def first_arrivals(batch: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """The calls that arrive for the first time, or by a copy earlier than those
    seen before: one row per call, as it arrived first, whatever
    order its copies are read in. ``was`` is the arrival that counted before."""
    arrival = F.struct("ingested_at", "started_at", "queue")
    arrivals = batch.select("call_id", arrival.alias("new"))
    none = F.lit(None).cast(arrivals.schema["new"].dataType)
    arrivals = arrivals.withColumn("old", none)
    if seen is not None:
        again = seen.join(batch.select("call_id"), "call_id", "left_semi") \
                    .unionByName(seen.where(F.col("call_id").isNull()))
        arrivals = arrivals.unionByName(again.select("call_id", none.alias("new"), arrival.alias("old")))
    first = arrivals.groupBy("call_id").agg(F.min("new").alias("first"), F.min("old").alias("was"))
    return first.where(F.col("was").isNull() | (F.col("first") < F.col("was"))) \
                .select("call_id", "first.*", "was")


def daily_changes(calls: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """What first arrivals add to the calls per (day, queue), less what their
    calls counted for before. Late ones (ingested more than the given hours
    after they started) are counted apart."""
    def arrival(row: str, times: int) -> Column:
        return F.struct(*[F.col(row + c).alias(c) for c in ("ingested_at", "started_at", "queue")],
                        F.lit(times).alias("times"))

    now, before = arrival("", 1), arrival("was.", -1)
    counted = calls.select(F.inline(F.when(F.col("was").isNull(), F.array(now))
                                     .otherwise(F.array(now, before))))
    late = F.col("ingested_at") > F.col("started_at") + F.make_dt_interval(
        hours=F.lit(late_after_hours))
    return counted.groupBy(F.to_date("started_at").alias("day"), "queue").agg(
        F.sum(F.when(~late, F.col("times")).otherwise(0)).alias("call_count"),
        F.sum(F.when(late, F.col("times")).otherwise(0)).alias("late_count"))


@dataclass(frozen=True)
class Counts:
    """Counts kept over a call stream: the call ``columns`` they need, which of
    the arrived calls are new, ``new_calls(arrived, seen)``, and the ``changes``
    that these make."""
    columns: Sequence[str]
    new_calls: Callable[[DataFrame, DataFrame | None], DataFrame]
    changes: Callable[[DataFrame], DataFrame]


def run_updates(stream: DataFrame, state_dir: str, counts: Counts, available_now: bool = True,
                query_name: str | None = None):
    """Start the streaming query that stores the calls of each micro-batch.
    Returns the StreamingQuery. Call ``count_arrivals`` once it has ended; a
    query that doesn't end counts after every batch."""
    state = state_dir.rstrip("/")
    upto = _counted_upto(stream.sparkSession, state)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if upto is not None and batch_id <= upto:
            return  # written whole and counted before its run stopped
        batch.select(*counts.columns).write.mode("overwrite").parquet(f"{state}/calls/batch_id={batch_id}")
        if not available_now:
            count_arrivals(batch.sparkSession, state, counts)

    writer = (stream.writeStream.option("checkpointLocation", f"{state}/progress")
              .foreachBatch(write_batch))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def count_arrivals(spark: SparkSession, state_dir: str, counts: Counts) -> None:
    """Compare the calls stored since the last count with those before it, and
    write what they change. Changes of a count that stopped part-way are not in
    the log and never read."""
    state = state_dir.rstrip("/")
    if not exists(spark, f"{state}/calls"):
        return
    calls, upto = spark.read.parquet(f"{state}/calls"), _counted_upto(spark, state)
    seen = None
    if upto is not None:
        calls, seen = calls.where(F.col("batch_id") > upto), _calls_counted(spark, state, upto)
    latest = calls.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return
    counts.changes(counts.new_calls(calls, seen)).write.mode("overwrite") \
        .parquet(f"{state}/changes/batch_id={latest}")
    _log(spark, f"{state}/counted", latest)


def _log(spark: SparkSession, log: str, upto: int) -> None:
    spark.range(upto, upto + 1, numPartitions=1).toDF("upto").write.mode("append").parquet(log)


def _logged(spark: SparkSession, log: str) -> int | None:
    """The latest batch in a log of counts or compactions (one small row each)."""
    if not exists(spark, log):
        return None
    return spark.read.schema("upto bigint").parquet(log).agg(F.max("upto")).first()[0]


def _compacted_upto(spark: SparkSession, state: str) -> int | None:
    return _logged(spark, f"{state}/folds/log")


def _counted_upto(spark: SparkSession, state: str) -> int | None:
    counted = _logged(spark, f"{state}/counted")
    return _compacted_upto(spark, state) if counted is None else counted


def _since_fold(spark: SparkSession, state: str, name: str, rows: DataFrame) -> DataFrame:
    """Rows of the folder ``name``, those up to the last compaction from its fold."""
    upto = _compacted_upto(spark, state)
    if upto is None:
        return rows.drop("batch_id")
    return rows.where(F.col("batch_id") > upto).drop("batch_id") \
               .unionByName(spark.read.parquet(f"{state}/folds/{name}/upto={upto}"))


def _calls_counted(spark: SparkSession, state: str, upto: int) -> DataFrame:
    calls = spark.read.parquet(f"{state}/calls").where(F.col("batch_id") <= upto)
    return _since_fold(spark, state, "calls", calls)


def current_table(spark: SparkSession, state_dir: str, keys: Sequence[str],
                  values: Sequence[str], schema: str) -> DataFrame:
    """The counts of every key: the sum of all changes counted."""
    state = state_dir.rstrip("/")
    if _counted_upto(spark, state) is None:
        return spark.createDataFrame([], schema)
    changes = spark.read.parquet(f"{state}/changes")
    if exists(spark, f"{state}/counted"):
        counted = spark.read.schema("upto bigint").parquet(f"{state}/counted")
        changes = changes.join(counted, F.col("batch_id") == F.col("upto"), "left_semi")
    return _since_fold(spark, state, "changes", changes) \
        .groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in values])


def compact(spark: SparkSession, state_dir: str, keys: Sequence[str], values: Sequence[str],
            schema: str) -> int | None:
    """Fold everything counted so far into one table of counts and one of
    calls, so later reads and counts open only the files after it. Run it
    between runs of the stream. Nothing is deleted: a fold is a new folder,
    used once its log row is written (an interrupted compaction is simply
    ignored). Returns the last batch folded."""
    state = state_dir.rstrip("/")
    upto = _counted_upto(spark, state)
    if upto is None or upto == _compacted_upto(spark, state):
        return upto
    folds = {"changes": current_table(spark, state, keys, values, schema),
             "calls": _calls_counted(spark, state, upto)}
    for name, rows in folds.items():
        rows.write.mode("overwrite").parquet(f"{state}/folds/{name}/upto={upto}")
    _log(spark, f"{state}/folds/log", upto)
    return upto


CONTACT_SCHEMA = "contact_id string, call_count bigint"
DAILY_SCHEMA = "day date, queue string, call_count bigint, late_count bigint"


def calls_per_contact_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                             max_files_per_trigger: int | None = None,
                             horizon: str | None = None) -> DataFrame:
    """Process every call landed so far (resuming from saved progress) and
    return the current calls per contact."""
    counts = Counts(["contact_id", "call_id", "ingested_at"],
                    lambda arrived, seen: distinct_calls(arrived, seen, horizon), contact_counts)
    run_updates(read_call_stream(spark, landing_dir, max_files_per_trigger), state_dir,
                counts).awaitTermination()
    count_arrivals(spark, state_dir, counts)
    return current_table(spark, state_dir, ["contact_id"], ["call_count"], CONTACT_SCHEMA)


def calls_daily_stream(spark: SparkSession, landing_dir: str, state_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every call landed so far and return the current calls per day
    and queue, with late calls counted apart. A redelivered call counts by its
    earliest arrival: when an earlier copy comes later, the counts are
    corrected."""
    counts = Counts(["call_id", "ingested_at", "started_at", "queue"], first_arrivals, daily_changes)
    run_updates(read_call_stream(spark, landing_dir, max_files_per_trigger), state_dir,
                counts).awaitTermination()
    count_arrivals(spark, state_dir, counts)
    days = current_table(spark, state_dir, ["day", "queue"], ["call_count", "late_count"],
                         DAILY_SCHEMA)
    return days.where(F.col("call_count") + F.col("late_count") > 0)
