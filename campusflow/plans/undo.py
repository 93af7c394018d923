"""Taking back a graduation reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusflow.plans.jobs import REGISTRY_COLUMNS, last_published, sync_targets
from campusflow.session import scratch_path
from campusflow.sinks.files import checkpoint_table, exists, read_stored

#: What tells registry rows apart: everything but the flag that a run changes.
_IDENTITY = [c for c in REGISTRY_COLUMNS if c != "active"]


def _numbered(rows: DataFrame, order: str = "active") -> DataFrame:
    """Number rows that are equal but for ``active``, so that each copy has its own partner."""
    same = Window.partitionBy(*_IDENTITY).orderBy(F.col(order).asc_nulls_first())
    return rows.select(F.struct(*_IDENTITY).alias("row"), "active", F.row_number().over(same).alias("copy"))


def undo_registry(now: DataFrame, before: DataFrame, inserted: DataFrame) -> DataFrame:
    """Each row of ``now`` with ``action``: 'withdraw' if the run inserted it,
    'reset' (``active`` being the former value again) if the run released it,
    else NULL. Rows that others added or changed since keep their values."""
    withdrawn = inserted.groupBy(F.struct(*_IDENTITY).alias("gone")).agg(F.count(F.lit(1)).alias("copies"))
    rows = _numbered(now).join(withdrawn, F.col("row") == F.col("gone"), "left")
    rows = rows.withColumn("withdraw", F.coalesce(F.col("copy") <= F.col("copies"), F.lit(False)))
    old = _numbered(before).where(~F.col("active").eqNullSafe(1)) \
        .select(F.col("row").alias("was"), F.col("active").alias("former"), F.col("copy").alias("nth"))
    place = F.col("copy") - F.coalesce("copies", F.lit(0))
    rows = rows.join(old, (F.col("row") == F.col("was")) & (place == F.col("nth")), "left")
    reset = ~F.col("withdraw") & F.col("nth").isNotNull() & (F.col("active") == 1)
    return rows.select("row.*", F.when(reset, F.col("former")).otherwise(F.col("active")).alias("active"),
                       F.when(F.col("withdraw"), "withdraw").when(reset, "reset").alias("action"))


def undo_sync(spark: SparkSession, state_dir: str, registry: DataFrame | None = None,
              records: DataFrame | None = None) -> DataFrame:
    """Withdraw the last run's registrations, reset the ceremonies it released
    and restore the remote records it deleted, from what the run stored.

    ``registry`` and ``records`` are the targets as they are now, by default as
    the run left them. Both new tables are written first and published by one
    row, so either both are undone or none. Undoing again changes nothing.
    Returns the rows per action."""
    state = state_dir.rstrip("/")
    last = last_published(spark, state)
    counts = dict.fromkeys(("withdraw", "restore", "reset"), 0)
    if last is not None and not exists(spark, f"{last['run']}/undone"):
        run, path = last["run"], scratch_path(spark, "undo").rsplit("/", 1)[1]
        path = f"{state}/runs/{path}"
        left_registry, left_records = sync_targets(spark, state)
        before = read_stored(spark, f"{run}/stage/registry_before")
        inserted = read_stored(spark, f"{run}/registry_appended").exceptAll(before.select(*REGISTRY_COLUMNS))
        marked = checkpoint_table(undo_registry(registry or left_registry, before, inserted), f"{path}/marked")
        now = records or left_records
        deleted = read_stored(spark, f"{run}/stage/remote_deletes")
        back = checkpoint_table(deleted.join(now.select(F.col("record_id").alias("there")), F.col("record_id").eqNullSafe(F.col("there")), "left_anti"), f"{path}/restored")
        checkpoint_table(marked.where("action IS NULL OR action = 'reset'").select(*REGISTRY_COLUMNS), f"{path}/registry_activated")
        checkpoint_table(now.unionByName(back), f"{path}/remote_after_delete")
        counts |= {r["action"]: r["count"] for r in marked.where("action IS NOT NULL").groupBy("action").count().collect()}
        counts["restore"] = back.count()
        spark.createDataFrame([(run,)], "run string").write.parquet(f"{path}/undone")
        spark.createDataFrame([(last["version"] + 1, path, last["fetched_to"])], "version int, run string, fetched_to timestamp_ntz") \
             .coalesce(1).write.mode("append").parquet(f"{state}/published")
    return spark.createDataFrame(list(counts.items()), "action string, row_count bigint")
