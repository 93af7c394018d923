"""Delivery of the reconciliation's changes to the registry and the remote table.

The job writes to the systems themselves, so what counts is that nothing is
sent twice, wherever a run stops:

- The registry takes all inserts in one commit and all releases in another.
  Each commit also stores the delivery's name, so a run that stopped between
  the commit and its own next step asks the registry and goes on.
- Remote records are deleted one by one. Accepted deletes are listed by Spark's
  committed output. Those of a task or run that was lost are in doubt: before
  such a record is sent again, the remote table is asked whether it is still there.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator
from typing import Protocol

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.plans import reconciliation as R
from campusflow.plans.jobs import DELETE_FILE, IMPORT_FILE, RELEASE_FILE, _as_date, \
    append_registrations
from campusflow.session import scratch_path
from campusflow.sinks.files import checkpoint_table, exists, read_stored, write_snapshot
from campusflow.sinks.keyed import KeyedTable
from campusflow.sources import remote


class Registry(Protocol):
    """The graduation registry. Each change lands at once, with its name."""

    def read(self) -> DataFrame: ...

    def applied(self, change: str) -> bool: ...

    def insert(self, rows: DataFrame, change: str) -> None: ...

    def release(self, tax_ids: DataFrame, change: str) -> None: ...


class RemoteRecords(Protocol):
    """One task's connection to the remote table."""

    def exists(self, record_id: str) -> bool: ...

    def delete(self, record_id: str) -> object: ...


class StoredRegistry:
    """The registry as a keyed table of Parquet files."""

    def __init__(self, table: KeyedTable):
        self.table, self.read, self.applied = table, table.read, table.applied

    def insert(self, rows: DataFrame, change: str) -> None:
        self.table.add(rows, change)

    def release(self, tax_ids: DataFrame, change: str) -> None:
        ids = tax_ids.select(F.col("tax_id").alias("released")).distinct()

        def activate(rows: DataFrame) -> DataFrame:
            found = rows.join(ids, rows["tax_id"].eqNullSafe(ids["released"]), "left_semi").withColumn("active", F.lit(1))
            return found.unionByName(rows.join(ids, rows["tax_id"].eqNullSafe(ids["released"]), "left_anti"))
        self.table.rewrite(tax_ids, activate, change)


def send_deletes(deletes: DataFrame, connect: Callable[[], RemoteRecords], sent: str) -> None:
    """Delete every record of ``deletes`` once and list the accepted ones under
    ``sent``. A stopped call can be repeated. Speculative execution must be off:
    two copies of a task would both send."""
    spark = deletes.sparkSession
    if exists(spark, f"{sent}/accepted"):
        return
    doubtful = exists(spark, f"{sent}/begun")
    if not doubtful:
        spark.range(1).write.parquet(f"{sent}/begun")

    def send(rows: Iterator) -> Iterator:
        target, ask = connect(), doubtful or TaskContext.get().attemptNumber() > 0
        for batch in rows:
            for record in batch["record_id"]:
                if not ask or target.exists(record):
                    target.delete(record)
            yield batch

    ids = deletes.where("record_id IS NOT NULL").select("record_id").distinct()
    ids.mapInPandas(send, "record_id string").write.mode("overwrite").parquet(f"{sent}/accepted")


def released_tax_ids(registry: DataFrame, snap: DataFrame) -> DataFrame:
    """``(tax_id, affected_rows)``: each tax id with a dated remote record, and
    the registry rows that hold it. Counted per tax id, so no pairs are built."""
    held = registry.groupBy("tax_id").agg(F.count(F.lit(1)).alias("affected_rows"))
    dated = snap.where(~F.col("ceremony_date").eqNullSafe("")).select(F.col("tax_id").alias("dated")).distinct()
    return held.join(dated, held["tax_id"].eqNullSafe(dated["dated"]), "left_semi")


def deliver(spark: SparkSession, source_dir: str, registry: Registry, connect: Callable[[], RemoteRecords],
            state_dir: str, run_date=None, snap: DataFrame | None = None) -> DataFrame:
    """Send the day's changes and list them: ``(target, action, record_key,
    affected_rows)``.

    The remote table is read once, before any change (``snap``, by default the
    log of page fetches). Change sets are stored under ``state_dir`` first and a
    stopped run goes on from them; called again after its end, the run sends
    nothing and returns the same list. Dated files are written before the
    change they describe."""
    day = _as_date(run_date)
    run, files = f"{state_dir.rstrip('/')}/{day.isoformat()}", f"{state_dir.rstrip('/')}/files"

    def once(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        path = f"{run}/{name}"
        return read_stored(spark, path) if exists(spark, path) else checkpoint_table(build(), path)

    table = once("snapshot", lambda: R.snapshot_of(spark, source_dir) if snap is None else snap)
    before = once("registry", registry.read)
    conformed = once("graduates", lambda: R.graduates_conformed(spark, source_dir))
    new = once("new_registrations", lambda: R.new_registration_rows(conformed, before))
    imports = once("imports", lambda: R.remote_import_rows(new, table))
    deletes = once("deletes", lambda: R.remote_delete_rows(conformed, table))
    stamp = _dt.datetime.combine(day, _dt.time())
    inserts = once("inserts", lambda: append_registrations(before.limit(0), new, stamp))
    after = before.unionByName(inserts)
    releases = once("releases", lambda: released_tax_ids(after, table))

    if not registry.applied(f"{day} insert") and not inserts.isEmpty():
        registry.insert(inserts, f"{day} insert")
    write_snapshot(imports, files, IMPORT_FILE, day)
    write_snapshot(deletes, files, DELETE_FILE, day)
    send_deletes(deletes, connect, f"{run}/sent")
    write_snapshot(R.activation_pairs(after, table), files, RELEASE_FILE, day)
    if not registry.applied(f"{day} release") and not releases.isEmpty():
        registry.release(releases.select("tax_id"), f"{day} release")

    def sent(target: str, action: str, rows: DataFrame, key: str, affected: str = "1L") -> DataFrame:
        return rows.select(F.lit(target).alias("target"), F.lit(action).alias("action"), F.col(key).alias("record_key"), F.expr(affected).alias("affected_rows"))
    return sent("registry", "insert", new, "reg_no").union(sent("remote", "delete", deletes, "record_id")) \
        .union(sent("registry", "release", releases, "tax_id", "affected_rows"))


class _MarkedRecords:
    """Deletes against a stored copy: accepted as they come, applied below."""

    def exists(self, record_id: str) -> bool:
        return True

    def delete(self, record_id: str) -> None:
        pass


def graduation_sync_delivery(spark: SparkSession, source_dir: str, run_date=None, state_dir: str | None = None,
                             parts: int = 16) -> DataFrame:
    """Deliver to stored copies of the registry and the remote table under
    ``state_dir``, each in ``parts`` parts; ``deliver`` takes the systems themselves."""
    state = (state_dir or scratch_path(spark, "graduation-delivery")).rstrip("/")
    registry = KeyedTable(spark, f"{state}/registry", "tax_id", parts).create(R.registry_table(spark, source_dir))
    records = KeyedTable(spark, f"{state}/remote", "record_id", parts).create(remote.snapshot(R.remote_pages_table(spark, source_dir)))
    day = _as_date(run_date)
    sent = deliver(spark, source_dir, StoredRegistry(registry), _MarkedRecords, f"{state}/runs", day, records.read())
    accepted = read_stored(spark, f"{state}/runs/{day.isoformat()}/sent/accepted")
    records.rewrite(accepted, lambda rows: rows.join(accepted, "record_id", "left_anti").select(*rows.columns), f"{day} delete")
    return sent
