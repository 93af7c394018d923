"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campusflow.session import scratch_path


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write a result once under ``spark.checkpoint.dir`` and read it back.
    ``options`` are those of the Parquet writer.

    Later steps then reuse the stored columns instead of recomputing them,
    and a lost executor costs only its running tasks."""
    path = scratch_path(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_columns(spark: SparkSession, sf_dir: str, table: str, *columns: str) -> DataFrame:
    """Only the named columns of a table of the source folder."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet").select(*columns)
