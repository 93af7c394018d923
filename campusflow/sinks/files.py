"""File sinks built on Spark's own writers.

Every write goes through Spark's commit protocol: task outputs are
committed only when the whole job succeeds, so a reader never sees half of
a write, and a task lost with its executor is simply re-run.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from campusflow.functions.scalars import dated_label


def write_report(df: DataFrame, path: str, fmt: str = "parquet",
                 order_by: list[str] | None = None) -> str:
    """Overwrite a named result table, optionally sorted by its keys.

    A sort before the write range-partitions the rows, so the part files
    are in key order and each holds a contiguous key range.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return path


def checkpoint_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back with the very same schema.

    Cuts the lineage of a long plan: later reports read the stored rows
    instead of recomputing every join. Types are kept exactly (text ids keep
    their leading zeros, money stays decimal, no index column appears).
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a result once and cut its lineage with a reliable checkpoint
    in the shared checkpoint folder, so writing it and handing it out do not
    recompute its inputs. The checkpoint folder is private to this result."""
    from campusflow.session import shared_dir
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_stored(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a stored table has been committed at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def snapshot_path(root: str, prefix: str, run_date: _dt.date | str) -> str:
    """``root/run_date=YYYY-MM-DD/prefix_YYYY-MM-DD``."""
    label = dated_label(prefix, run_date)
    return f"{root.rstrip('/')}/run_date={label[-10:]}/{label}"


def write_snapshot(df: DataFrame, root: str, prefix: str, run_date) -> str:
    """Write a dated audit copy; a same-day rerun replaces it, an empty set
    included (an empty write still commits a schema-only file)."""
    path = snapshot_path(root, prefix, run_date)
    df.write.mode("overwrite").parquet(path)
    return path


def write_dated_copies(spark: SparkSession, copies: dict[str, Callable[[str], DataFrame]], root: str, run_date) -> dict[str, str]:
    """Write all audit copies of a date and then let them replace its earlier
    ones together. ``copies`` makes the rows for each prefix, given the folder
    where the copies before it lie. Until the last is written, readers keep the
    old ones. Returns the path of each copy by its label."""
    root, day = root.rstrip("/"), dated_label("", run_date)[1:]
    folder = f"{root}/run_date={day}/{uuid.uuid4().hex[:12]}"
    written = {}
    for prefix, rows in copies.items():
        label = dated_label(prefix, run_date)
        written[label] = f"{folder}/{label}"
        rows(folder).write.parquet(written[label])
    version = 1 + (read_stored(spark, f"{root}/current").count() if exists(spark, f"{root}/current") else 0)
    spark.createDataFrame([(version, day, folder)], "version int, run_date string, folder string") \
         .coalesce(1).write.mode("append").parquet(f"{root}/current")
    return written


def read_dated_copy(spark: SparkSession, root: str, prefix: str, run_date) -> DataFrame:
    """The current audit copy of a date."""
    label = dated_label(prefix, run_date)
    versions = read_stored(spark, f"{root.rstrip('/')}/current").where(F.col("run_date") == label[-10:])
    return read_stored(spark, f"{versions.orderBy(F.desc('version')).first()['folder']}/{label}")
