"""Whole jobs: the student analytics run and the graduation reconciliation.

Both jobs cut lineage by writing tables to the shared folder named in
``spark.checkpoint.dir`` (or a folder the caller gives), never to a local
temporary folder, so a lost executor only re-runs its own tasks and a
stopped job can resume from what it stored.

The graduation run keeps the reconciliation's order: every change set and
the remote snapshot are computed from the inputs and **stored** before any
target is written, because the change sets are lazy plans over the very
tables the run changes (recomputing new registrations after the registry
append would find none). Each completed step leaves a marker; a stopped run
called again skips finished steps and reuses the stored sets, so every write
is applied at most once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.scalars import dated_label
from campusflow.operators.joins import flag_matches
from campusflow.plans import analytics as A
from campusflow.plans import reconciliation as R
from campusflow.session import scratch_path, shared_dir
from campusflow.sinks.files import checkpoint_table, exists, read_stored, snapshot_path, \
    write_dated_copies, write_report, write_snapshot
from campusflow.sources import remote
from campusflow.sources.schemas import ANALYTICS_SOURCES, REGISTRY
from campusflow.sources.tables import read_tables

REGISTRY_COLUMNS = tuple(f.name for f in REGISTRY.fields)

# Prefixes of the dated audit copies written by a reconciliation run.
IMPORT_FILE = "importar_sn"
DELETE_FILE = "deletado_sn"
RELEASE_FILE = "ata_liberada_pda"
ARCHIVE_FILE = "base_colacao"


def _counts(spark: SparkSession, label_col: str, items: list[tuple[str, str]]) -> DataFrame:
    """One row per stored table: its label and the rows it holds.

    The counts are taken now (one small job per table) and returned as a
    handful of rows, so the summary stays true after later runs replace
    the tables."""
    rows = [(label, spark.read.parquet(path).count()) for label, path in items]
    return spark.createDataFrame(rows, f"{label_col} string, row_count bigint")


# ---------------------------------------------------------------------------
# Student analytics

def student_analytics_run(spark: SparkSession, source_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Six sources in; the profile checkpoint, campus scorecard, pilot
    students, advisor portfolios and graduated-students export out.

    Every report is built from the reloaded checkpoint, so the five-way
    join runs once. Reports overwrite those of earlier runs; the advisor
    draw is a seeded hash, so a rerun writes the same rows.
    """
    out = (output_dir or f"{shared_dir(spark)}/student_analytics").rstrip("/")
    tables = read_tables(spark, source_dir, ANALYTICS_SOURCES)
    profile = checkpoint_table(A.build_profile(tables), f"{out}/enrolment_profile")

    write_report(A.score_units(profile), f"{out}/unit_scorecard", order_by=["unit_name"])
    write_report(A.select_pilot_students(profile), f"{out}/pilot_students")
    pilots = spark.read.parquet(f"{out}/pilot_students")
    write_report(A.advisor_measures(pilots), f"{out}/advisor_portfolios",
                 order_by=["unit_name", "advisor"])
    write_report(A.graduated_rows(profile), f"{out}/graduated_students_export")
    return _counts(spark, "report", [
        (name, f"{out}/{name}") for name in
        ("enrolment_profile", "unit_scorecard", "pilot_students", "graduated_students_export")])


def analytics_resume_from_checkpoint(spark: SparkSession, source_dir: str,
                                     checkpoint_dir: str | None = None) -> DataFrame:
    """The enrolment profile written as a checkpoint and reloaded from it,
    with exactly the profile's column types; reports built from it equal
    those built from the sources. Without a folder, each call gets a fresh
    one under the shared checkpoint folder."""
    path = (checkpoint_dir or scratch_path(spark, "analytics-checkpoint")).rstrip("/")
    tables = read_tables(spark, source_dir, ANALYTICS_SOURCES)
    return checkpoint_table(A.build_profile(tables), f"{path}/enrolment_profile")


# ---------------------------------------------------------------------------
# Graduation reconciliation: change application

def append_registrations(registry: DataFrame, new_rows: DataFrame,
                         inserted_at: _dt.datetime) -> DataFrame:
    """The registry with this run's new registrations added (active = 0)."""
    added = new_rows.select(
        "reg_no", "student_code", "full_name", "tax_id", "course_id", "course",
        "source_system", "remote_key", F.lit(0).cast("int").alias("active"),
        F.lit(inserted_at).cast("timestamp_ntz").alias("registered_at"))
    return registry.select(*REGISTRY_COLUMNS).unionByName(added)


def activate_registry(registry: DataFrame, snap: DataFrame) -> DataFrame:
    """Set active = 1 on every registry row with a dated remote record of the
    same tax id. The match side is reduced to distinct tax ids first, so a
    row matched many times is updated once and no row is added."""
    joined = flag_matches(registry, R._dated(snap), "tax_id", flag="__matched")
    return joined.select(*[
        F.when(F.col("__matched"), F.lit(1)).otherwise(F.col("active")).alias("active")
        if c == "active" else F.col(c) for c in REGISTRY_COLUMNS])


def apply_deletes(remote_table: DataFrame, deletes: DataFrame) -> DataFrame:
    """The remote table without the deleted record ids. Deleting an id that
    is already gone changes nothing, so applying twice is the same."""
    ids = deletes.select(F.col("record_id").alias("d_id")).distinct()
    return remote_table.join(ids, remote_table["record_id"].eqNullSafe(ids["d_id"]),
                             "left_anti")


def registry_append(spark: SparkSession, source_dir: str,
                    target_dir: str | None = None) -> DataFrame:
    """The registry after this run's new registrations are inserted in one
    commit (one Spark write job of the whole new table version)."""
    target = (target_dir or scratch_path(spark, "registry-append")).rstrip("/")
    registry = R.registry_table(spark, source_dir)
    new_rows = checkpoint_table(R.new_registrations_of(spark, source_dir), f"{target}/new_rows")
    appended = append_registrations(registry, new_rows, _dt.datetime.now().replace(microsecond=0))
    return checkpoint_table(appended, f"{target}/registry")


def registry_activate(spark: SparkSession, source_dir: str,
                      target_dir: str | None = None) -> DataFrame:
    """The registry after ceremonies found in the remote table are released,
    written as one new version of the table."""
    target = (target_dir or scratch_path(spark, "registry-activate")).rstrip("/")
    activated = activate_registry(R.registry_table(spark, source_dir),
                                  R.snapshot_of(spark, source_dir))
    return checkpoint_table(activated, f"{target}/registry")


def remote_delete_apply(spark: SparkSession, source_dir: str,
                        target_dir: str | None = None, run_date=None) -> DataFrame:
    """The remote table after the orphan records are deleted; the audit copy
    of the deletes is written first."""
    target = (target_dir or scratch_path(spark, "remote-delete-apply")).rstrip("/")
    run_date = run_date or _dt.date.today()
    snap = checkpoint_table(R.snapshot_of(spark, source_dir), f"{target}/snapshot")
    conformed = R.graduates_conformed(spark, source_dir)
    audit = write_snapshot(R.remote_delete_rows(conformed, snap), f"{target}/audit",
                           DELETE_FILE, run_date)
    deletes = spark.read.parquet(audit)
    return checkpoint_table(apply_deletes(snap, deletes), f"{target}/remote_table")


def dated_snapshots(spark: SparkSession, source_dir: str, run_date=None,
                    root: str | None = None) -> DataFrame:
    """Dated audit copies of imports, deletes, activations and the remote
    snapshot. A rerun on the same date replaces that date's copies together;
    one that stops leaves the old copies as they were."""
    run_date = _as_date(run_date)
    root = (root or f"{shared_dir(spark)}/dated_snapshots").rstrip("/")
    conformed = R.graduates_conformed(spark, source_dir)
    registry = R.registry_table(spark, source_dir)

    def snap(folder: str) -> DataFrame:
        return read_stored(spark, f"{folder}/{dated_label(ARCHIVE_FILE, run_date)}")

    written = write_dated_copies(spark, {
        ARCHIVE_FILE: lambda _: R.snapshot_of(spark, source_dir),
        IMPORT_FILE: lambda f: R.remote_import_rows(R.new_registration_rows(conformed, registry), snap(f)),
        DELETE_FILE: lambda f: R.remote_delete_rows(conformed, snap(f)),
        RELEASE_FILE: lambda f: R.activation_pairs(registry, snap(f)),
    }, root, run_date)
    rows = [(label, run_date, spark.read.parquet(path).count()) for label, path in written.items()]
    return spark.createDataFrame(rows, "label string, run_date date, row_count bigint")


def _as_date(run_date) -> _dt.date:
    if run_date is None:
        return _dt.date.today()
    if isinstance(run_date, str):
        return _dt.date.fromisoformat(run_date)
    return run_date


# ---------------------------------------------------------------------------
# Graduation reconciliation: the whole run

SYNC_STEPS = ("stage", "register", "import_file", "delete", "activate", "archive")
SYNC_ACTIONS = ("registered", "import_file", "deleted", "activated", "archived")


class StopAfter(RuntimeError):
    """Raised when a run is told to stop after a given step."""


class TooManyDeletes(RuntimeError):
    """Raised before deleting when the orphans exceed the allowed share of
    the remote table (an empty or truncated extract makes every undated
    remote record look orphaned)."""


def graduation_sync_run(spark: SparkSession, source_dir: str, run_date=None,
                        state_dir: str | None = None, run_id: str | None = None,
                        stop_after: str | None = None,
                        max_delete_share: float | None = None) -> DataFrame:
    """Register new graduates, export remote imports, delete remote orphans,
    release ceremonies and archive the remote snapshot.

    ``state_dir`` holds each run's stored change sets and, as a list of
    published runs, the targets: the registry and the remote table that the
    last of them left. A later run starts from these and merges the fetches
    that the page log has gained since; a deleted record stays away unless
    such a fetch lists it again. The first run starts from the source
    registry and the whole page log.

    A run that stopped is resumed after its last finished step, unless another
    run has published since. A finished run called again runs anew, on the
    targets it left, and replaces that day's files.
    Without a ``state_dir`` the run gets a fresh folder under the shared
    checkpoint folder, i.e. a one-off run from the sources.
    ``stop_after`` ends the run after the named step (for staged rollouts
    and for checking that a resumed run ends in the same state).
    ``max_delete_share`` makes the run refuse (raise, deleting nothing) when
    the orphans exceed that share of the remote snapshot.
    """
    run_date = _as_date(run_date)
    state = (state_dir or scratch_path(spark, "graduation-sync")).rstrip("/")
    files = f"{state}/files"
    last = last_published(spark, state)
    run = _open_attempt(spark, f"{state}/runs/{run_id or run_date.isoformat()}", last)

    def done(step):
        return exists(spark, f"{run}/_steps/{step}")

    def mark(step):
        spark.range(1).select(F.lit(step).alias("step")).write.mode("overwrite") \
             .parquet(f"{run}/_steps/{step}")
        if stop_after == step:
            raise StopAfter(step)

    # 1. Stage: compute every change set and the snapshot, store them all.
    if not done("stage"):
        pages = R.remote_pages_table(spark, source_dir)
        if last is None:
            registry, snap = R.registry_table(spark, source_dir), remote.snapshot(pages)
        else:
            registry, snap = sync_targets(spark, state)
            if last["fetched_to"] is not None:
                pages = pages.where(F.col("fetched_at") > F.lit(last["fetched_to"]))
            snap = remote.merge_snapshots(snap, remote.snapshot(pages))
        fetched_to = F.max("fetched_at")
        if last is not None and last["fetched_to"] is not None:
            fetched_to = F.coalesce(fetched_to, F.lit(last["fetched_to"]))
        checkpoint_table(pages.agg(fetched_to.alias("fetched_to")).select(
            F.lit(last["version"] + 1 if last else 1).alias("version"), F.lit(run).alias("run"),
            "fetched_to"), f"{run}/stage/publication")
        conformed = R.graduates_conformed(spark, source_dir)
        registry = checkpoint_table(registry, f"{run}/stage/registry_before")
        snap = checkpoint_table(snap, f"{run}/stage/snapshot")
        new_rows = checkpoint_table(R.new_registration_rows(conformed, registry),
                                    f"{run}/stage/new_registrations")
        checkpoint_table(R.remote_import_rows(new_rows, snap), f"{run}/stage/remote_imports")
        checkpoint_table(R.remote_delete_rows(conformed, snap), f"{run}/stage/remote_deletes")
        mark("stage")
    stage = {name: read_stored(spark, f"{run}/stage/{name}") for name in
             ("registry_before", "snapshot", "new_registrations", "remote_imports",
              "remote_deletes")}

    # 2. Register: the registry with the new rows, written as one commit.
    if not done("register"):
        appended = append_registrations(stage["registry_before"], stage["new_registrations"],
                                        _dt.datetime.combine(run_date, _dt.time()))
        checkpoint_table(appended, f"{run}/registry_appended")
        mark("register")

    # 3. The dated import file (a file only; nothing is posted).
    if not done("import_file"):
        write_snapshot(stage["remote_imports"], files, IMPORT_FILE, run_date)
        mark("import_file")

    # 4. Deletes: audit copy first, then the remote table without them.
    if not done("delete"):
        if max_delete_share is not None:
            orphans, records = stage["remote_deletes"].count(), stage["snapshot"].count()
            if records and orphans > max_delete_share * records:
                raise TooManyDeletes(f"{orphans} of {records} remote records would be deleted")
        write_snapshot(stage["remote_deletes"], files, DELETE_FILE, run_date)
        checkpoint_table(apply_deletes(stage["snapshot"], stage["remote_deletes"]),
                         f"{run}/remote_after_delete")
        mark("delete")

    # 5. Activations on the registry as it stands after the append.
    if not done("activate"):
        appended = read_stored(spark, f"{run}/registry_appended")
        write_snapshot(R.activation_pairs(appended, stage["snapshot"]), files, RELEASE_FILE,
                       run_date)
        checkpoint_table(activate_registry(appended, stage["snapshot"]),
                         f"{run}/registry_activated")
        mark("activate")

    # 6. Archive the snapshot taken before the deletes, then publish the run's
    # tables as the targets by one appended row.
    if not done("archive"):
        write_snapshot(stage["snapshot"], files, ARCHIVE_FILE, run_date)
        read_stored(spark, f"{run}/stage/publication").write.mode("append") \
            .parquet(f"{state}/published")
        mark("archive")

    counts = _counts(spark, "action", [
        ("registered", f"{run}/stage/new_registrations"),
        ("import_file", snapshot_path(files, IMPORT_FILE, run_date)),
        ("deleted", snapshot_path(files, DELETE_FILE, run_date)),
        ("activated", snapshot_path(files, RELEASE_FILE, run_date)),
        ("archived", snapshot_path(files, ARCHIVE_FILE, run_date)),
    ])
    mark("finished")
    return counts


def sync_targets(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame]:
    """The registry and the remote table as the last published run left them."""
    run = last_published(spark, state_dir.rstrip("/"))["run"]
    return (read_stored(spark, f"{run}/registry_activated"),
            read_stored(spark, f"{run}/remote_after_delete"))


def last_published(spark: SparkSession, state: str) -> Row | None:
    """``version``, ``run`` folder and ``fetched_to`` of the last published run."""
    path = f"{state}/published"
    if not exists(spark, path):
        return None
    return spark.read.parquet(path).orderBy(F.desc("version")).first()


def _open_attempt(spark: SparkSession, run: str, last: Row | None) -> str:
    """The folder of the run's unfinished attempt, or of a new one. An attempt
    staged before another run published would undo that run's changes."""
    number = 1
    while exists(spark, f"{run}/attempt-{number}/_steps/stage"):
        attempt = f"{run}/attempt-{number}"
        staged = read_stored(spark, f"{attempt}/stage/publication").first()
        current = last is None or staged["version"] > last["version"] or last["run"] == attempt
        if current and not exists(spark, f"{attempt}/_steps/finished"):
            return attempt
        number += 1
    return f"{run}/attempt-{number}"
