"""Graduation reconciliation: graduates vs registry vs remote table.

Change sets are computed as keyed joins and never applied here (see
``campusflow.plans.jobs`` for the run that stores and applies them).
Key comparisons follow the registry's rules: exact text, and NULL matches
NULL. A null-safe equality is still an equi-join, so Spark hash-partitions
or broadcasts as usual; anti joins never emit pairs, and the pair listings
that must multiply repeats do so only where the report asks for pairs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.operators.joins import anti_join_new, anti_join_orphans, flag_matches, \
    join_indicator, skew_safe_pairs
from campusflow.operators.relational import remap_values
from campusflow.operators.setops import union_sources
from campusflow.sources import remote
from campusflow.sources.schemas import GRADUATE_EXTRACTS, GRADUATES
from campusflow.session import shared_dir
from campusflow.sinks.files import materialize, write_report, write_snapshot
from campusflow.sources.tables import read_table

GRADUATE_COLUMNS = tuple(f.name for f in GRADUATES.fields)

# Course names of the online system conformed to the registry's spelling
# (values as the registry expects them, leading blank and spelling included).
COURSE_NAME_FIXES = {
    "ENFERMAGEM": " de ENGERMAGEM",
    "ENGENHARIA CIVIL": "de ENGENHARIA CIVIL",
    "ENGENHARIA DE COMPUTAÇÃO": "de ENGENHARIA DE COMPUTAÇÃO",
    "ENGENHARIA DE PRODUÇÃO": "de ENGENHARIA DE PRODUÇÃO",
}

DEFAULT_CUTOFF = _dt.datetime(2020, 1, 1)


# ---------------------------------------------------------------------------
# Builders

def conform_graduates(extracts: list[DataFrame]) -> DataFrame:
    """Stack the extracts by column name, remove rows equal in all columns
    (NULL equals NULL) and conform course names. Rows that become equal only
    through the course fix are different entries of the source and all stay."""
    stacked = union_sources([e.select(*GRADUATE_COLUMNS) for e in extracts])
    return remap_values(stacked.distinct(), "course", COURSE_NAME_FIXES)


def unregistered(conformed: DataFrame, registry: DataFrame) -> DataFrame:
    """Conformed rows whose reg_no no registry row holds (NULL equals NULL).
    An anti join: registry repeats never multiply rows."""
    return anti_join_new(conformed, registry, "reg_no", null_safe=True)


def new_registration_rows(conformed: DataFrame, registry: DataFrame) -> DataFrame:
    """Unregistered conformed graduates with an academic secretary."""
    return unregistered(conformed, registry).where(F.col("registrar").isNotNull())


def missing_registrar_rows(conformed: DataFrame, registry: DataFrame) -> DataFrame:
    """Unregistered conformed graduates whose campus has no academic secretary."""
    return unregistered(conformed, registry).where(F.col("registrar").isNull())


def conflicting_rows(conformed: DataFrame) -> DataFrame:
    """reg_no values held by several conformed rows, with the columns whose
    values differ among them (NULL equals NULL), in extract order.

    A column is constant within a group when min = max and it is either
    never or always NULL: one partial aggregate, no per-column distinct."""
    keyed = conformed.where(F.col("reg_no").isNotNull())
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for c in GRADUATE_COLUMNS:
        aggs += [F.min(c).alias(f"mn_{c}"), F.max(c).alias(f"mx_{c}"),
                 F.count(c).alias(f"nn_{c}")]
    grouped = keyed.groupBy("reg_no").agg(*aggs).where(F.col("row_count") >= 2)
    differs = [F.when((F.col(f"mn_{c}") != F.col(f"mx_{c}"))
                      | ((F.col(f"nn_{c}") > 0) & (F.col(f"nn_{c}") < F.col("row_count"))),
                      F.lit(c)) for c in GRADUATE_COLUMNS]
    return grouped.select("reg_no", F.col("row_count").cast("bigint"),
                          F.array_compact(F.array(*differs)).alias("differing_columns"))


def duplicate_registrations(registry: DataFrame) -> DataFrame:
    """reg_no values (NULL as one group) held by several registry rows, with active rows."""
    grouped = registry.groupBy("reg_no").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count(F.when(F.col("active") == 1, F.lit(1))).cast("bigint").alias("active_rows"))
    return grouped.where(F.col("row_count") >= 2)


def duplicate_remote_keys(snap: DataFrame) -> DataFrame:
    """Remote keys (NULL as its own group) held by several records, with the
    record ids in ascending order. The id list is the report itself, so its
    length is that of the group."""
    grouped = snap.groupBy("remote_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("record_count"),
        F.sort_array(F.collect_list("record_id")).alias("record_ids"))
    return grouped.where(F.col("record_count") >= 2)


def ceremony_status_counts(snap: DataFrame) -> DataFrame:
    """Remote records by state of their ceremony date: blank, missing or dated."""
    status = (F.when(F.col("ceremony_date").isNull(), F.lit("missing"))
               .when(F.col("ceremony_date") == "", F.lit("blank"))
               .otherwise(F.lit("dated")))
    return snap.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).cast("bigint").alias("record_count"))


def remote_import_rows(new_rows: DataFrame, snap: DataFrame) -> DataFrame:
    """New registrations whose remote key the remote table lacks; the remote
    key is exported as the registration number."""
    missing = anti_join_new(new_rows, snap, "remote_key", null_safe=True)
    return missing.select(F.col("remote_key").alias("reg_no"), "tax_id", "source_system")


def remote_delete_rows(conformed: DataFrame, snap: DataFrame) -> DataFrame:
    """Remote records with an empty ceremony date whose remote key no
    eligible graduate holds. A NULL date is not empty."""
    orphans = anti_join_orphans(conformed, snap, "remote_key", null_safe=True)
    return orphans.where(F.col("ceremony_date") == "").select(*remote.SNAPSHOT_COLUMNS)


def _dated(snap: DataFrame) -> DataFrame:
    return snap.where(~F.col("ceremony_date").eqNullSafe(""))


def activation_pairs(registry: DataFrame, snap: DataFrame) -> DataFrame:
    """Registry rows paired with remote records of the same tax id (NULL
    matches NULL, '' matches '') whose ceremony date is not exactly ''.
    Repeats multiply, because each pair is a line of the release audit; a
    tax id shared by many rows (blank, NULL) is salted over many tasks."""
    rec = _dated(snap).select(F.col("tax_id").alias("r_tax_id"), "record_id", "ceremony_date")
    pairs = skew_safe_pairs(registry.select("reg_no", "tax_id"), rec, "tax_id", "r_tax_id")
    return pairs.select("reg_no", "tax_id", "record_id", "ceremony_date",
                        F.lit(1).cast("int").alias("active"))


def count_activation_pairs(registry: DataFrame, snap: DataFrame) -> DataFrame:
    """Number of activation pairs without emitting them: per tax id, the
    registry count times the dated-record count."""
    left = registry.groupBy("tax_id").agg(F.count(F.lit(1)).alias("a"))
    right = _dated(snap).groupBy(F.col("tax_id").alias("t")).agg(F.count(F.lit(1)).alias("b"))
    joined = left.join(right, left["tax_id"].eqNullSafe(right["t"]))
    return joined.agg(F.coalesce(F.sum(F.col("a") * F.col("b")), F.lit(0))
                       .cast("bigint").alias("row_count"))


def remote_matches(registry: DataFrame, snap: DataFrame) -> DataFrame:
    """Registry rows paired with remote records of the same tax id; repeats multiply."""
    rec = snap.select(F.col("tax_id").alias("r_tax_id"), "record_id", "remote_key",
                      "ceremony_date")
    pairs = skew_safe_pairs(registry.select("reg_no", "tax_id", "active"), rec, "tax_id",
                            "r_tax_id")
    return pairs.select("reg_no", "tax_id", "active", "record_id", "remote_key",
                        "ceremony_date")


def graduate_remote_comparison(conformed: DataFrame, snap: DataFrame) -> DataFrame:
    """Full comparison of graduates and remote records by remote key, each
    row tagged both, left_only or right_only."""
    g = conformed.select(F.col("remote_key").alias("g_key"), "reg_no")
    r = snap.select(F.col("remote_key").alias("r_key"), "record_id", "ceremony_date")
    tagged = join_indicator(g, r, "g_key", "r_key", how="full", null_safe=True)
    return tagged.select(F.coalesce("g_key", "r_key").alias("remote_key"), "reg_no",
                         "record_id", "ceremony_date", "tag")


def graduate_statuses(conformed: DataFrame, registry: DataFrame, snap: DataFrame) -> DataFrame:
    """Where each eligible graduate row stands in the reconciliation.

    Each flag comes from a join with the distinct keys of one table, so a
    graduate row is never repeated: registered (reg_no in the registry,
    NULL matching NULL), in_remote (remote key in the snapshot), released
    (a remote record of the same tax id has a ceremony date other than '').
    A missing or blank tax id names nobody and never counts as released.
    """
    out = conformed.select("reg_no", "remote_key", "tax_id", "source_system", "registrar")
    out = flag_matches(out, registry, "reg_no", flag="registered")
    out = flag_matches(out, snap, "remote_key", flag="in_remote")
    named = _dated(snap).where(F.trim("tax_id") != "")
    out = flag_matches(out, named, "tax_id", flag="released")
    status = (F.when(~F.col("registered") & F.col("registrar").isNull(), F.lit("held"))
               .when(~F.col("registered"), F.lit("new"))
               .when(F.col("released"), F.lit("released"))
               .otherwise(F.lit("registered")))
    return out.select("reg_no", "remote_key", "tax_id", "source_system", "registered",
                      "in_remote", "released", status.alias("status"))


def recent_records(snap: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Remote records created strictly after the cut-off (NULL left out)."""
    return snap.where(F.col("created_at") > F.lit(cutoff).cast("timestamp_ntz"))


# ---------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame

def _out(spark: SparkSession, output_dir: str | None) -> str:
    return (output_dir or f"{shared_dir(spark)}/reconciliation").rstrip("/")


def _dated_copy(spark: SparkSession, rows: DataFrame, prefix: str, run_date,
                output_dir: str | None) -> DataFrame:
    """Write a dated audit copy (a same-day rerun replaces it) and return
    the rows' plan, which does not depend on the written folder."""
    day = _dt.date.fromisoformat(run_date) if isinstance(run_date, str) else \
        (run_date or _dt.date.today())
    done = materialize(rows)
    write_snapshot(done, f"{_out(spark, output_dir)}/dated", prefix, day)
    return done

def _extracts(spark: SparkSession, source_dir: str) -> list[DataFrame]:
    return [read_table(spark, source_dir, name) for name in GRADUATE_EXTRACTS]


def graduates_conformed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eligible graduates stacked, whole-row repeats removed, course names conformed."""
    return conform_graduates(_extracts(spark, source_dir))


def registry_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The graduation registry with its declared schema."""
    return read_table(spark, source_dir, "registry")


def remote_pages_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log of remote page fetches with its declared schema."""
    return read_table(spark, source_dir, "remote_pages")


def remote_page_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of every accepted fetch, flattened, before de-duplication."""
    return remote.page_records(remote_pages_table(spark, source_dir)).drop("fetched_at")


def snapshot_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """The remote snapshot as a lazy plan (nothing written)."""
    return remote.snapshot(remote_pages_table(spark, source_dir))


def remote_snapshot(spark: SparkSession, source_dir: str,
                    output_dir: str | None = None) -> DataFrame:
    """The remote table as one flat snapshot, stored after two steps: failed
    fetches are set aside in a quarantine folder, and the stored snapshot is
    checked so that no record of an accepted page is lost or doubled."""
    out = _out(spark, output_dir)
    pages = remote_pages_table(spark, source_dir)
    write_report(remote.failed_fetches(pages), f"{out}/quarantine/failed_fetches")
    snap = materialize(remote.snapshot(pages))
    write_report(snap, f"{out}/remote_snapshot")
    remote.check_snapshot(pages, spark.read.parquet(f"{out}/remote_snapshot"))
    return snap


def remote_page_ingest(spark: SparkSession, source_dir: str,
                       output_dir: str | None = None) -> DataFrame:
    """The fetch log validation; fetches that are not accepted are written
    to the quarantine folder."""
    pages = remote_pages_table(spark, source_dir)
    write_report(remote.failed_fetches(pages),
                 f"{_out(spark, output_dir)}/quarantine/failed_fetches")
    return remote.page_log(pages)


def new_registrations_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """New registrations as a lazy plan (nothing written)."""
    return new_registration_rows(graduates_conformed(spark, source_dir),
                                 registry_table(spark, source_dir))


def new_registrations(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """New registrations, stored as a change set before any registry write
    (a later re-read of the registry would no longer find them)."""
    rows = materialize(new_registrations_of(spark, source_dir))
    write_report(rows, f"{_out(spark, output_dir)}/change_sets/new_registrations")
    return rows


def graduates_missing_registrar(spark: SparkSession, source_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """Unregistered graduates held back for lack of an academic secretary,
    written as a quarantine report."""
    held = missing_registrar_rows(graduates_conformed(spark, source_dir),
                                  registry_table(spark, source_dir))
    held = materialize(held)
    write_report(held, f"{_out(spark, output_dir)}/quarantine/graduates_missing_registrar")
    return held


def graduates_conflicting_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration numbers held by several conformed rows, with the columns that differ."""
    return conflicting_rows(graduates_conformed(spark, source_dir))


def registry_duplicate_reg_no(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registration numbers registered more than once."""
    return duplicate_registrations(registry_table(spark, source_dir))


def remote_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remote keys held by more than one remote record, with their record ids."""
    return duplicate_remote_keys(snapshot_of(spark, source_dir))


def remote_ceremony_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remote records by state of their ceremony date."""
    return ceremony_status_counts(snapshot_of(spark, source_dir))


def remote_imports(spark: SparkSession, source_dir: str, run_date=None,
                   output_dir: str | None = None) -> DataFrame:
    """This run's imports for the remote table, written as the dated file
    importar_sn_YYYY-MM-DD."""
    rows = remote_import_rows(new_registrations_of(spark, source_dir),
                              snapshot_of(spark, source_dir))
    return _dated_copy(spark, rows, "importar_sn", run_date, output_dir)


def remote_deletes(spark: SparkSession, source_dir: str, run_date=None,
                   output_dir: str | None = None) -> DataFrame:
    """Orphan remote records, written as the dated audit file
    deletado_sn_YYYY-MM-DD before anything is deleted."""
    rows = remote_delete_rows(graduates_conformed(spark, source_dir),
                              snapshot_of(spark, source_dir))
    return _dated_copy(spark, rows, "deletado_sn", run_date, output_dir)


def activations(spark: SparkSession, source_dir: str, run_date=None,
                output_dir: str | None = None) -> DataFrame:
    """Release pairs, written as the dated audit file
    ata_liberada_pda_YYYY-MM-DD."""
    rows = activation_pairs(registry_table(spark, source_dir), snapshot_of(spark, source_dir))
    return _dated_copy(spark, rows, "ata_liberada_pda", run_date, output_dir)


def graduate_remote_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full comparison of eligible graduates and remote records by remote key."""
    return graduate_remote_comparison(graduates_conformed(spark, source_dir),
                                      snapshot_of(spark, source_dir))


def registry_remote_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry rows paired with remote records of the same tax id."""
    return remote_matches(registry_table(spark, source_dir), snapshot_of(spark, source_dir))


def remote_recent_records(spark: SparkSession, source_dir: str,
                          cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Remote records created after the last extraction cut-off."""
    return recent_records(snapshot_of(spark, source_dir), cutoff)


def graduate_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each eligible graduate row stands: held, new, registered or released."""
    return graduate_statuses(graduates_conformed(spark, source_dir),
                             registry_table(spark, source_dir),
                             snapshot_of(spark, source_dir))


def sync_dry_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sizes of every change set, computed without touching any target.

    All seven counts are aggregates of one plan. The activation count is taken
    per tax id, so no pair is built.
    """
    extracts = _extracts(spark, source_dir)
    registry = registry_table(spark, source_dir)
    snap = snapshot_of(spark, source_dir)
    stacked = union_sources([e.select(*GRADUATE_COLUMNS) for e in extracts])
    conformed = conform_graduates(extracts)
    new_rows = new_registration_rows(conformed, registry)

    def size(action, df):
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
                 .select(F.lit(action).alias("action"), "row_count")

    parts = [size("stacked", stacked), size("conformed", conformed),
             size("new_registrations", new_rows),
             size("remote_imports", remote_import_rows(new_rows, snap)),
             size("remote_deletes", remote_delete_rows(conformed, snap)),
             count_activation_pairs(registry, snap)
             .select(F.lit("activations").alias("action"), "row_count"),
             size("remote_records", snap)]
    return union_sources(parts)
