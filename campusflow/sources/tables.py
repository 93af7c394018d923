"""Parquet readers that enforce the declared schemas.

The stored schema is read from the file footers only. Every declared column
must be present with exactly the declared type; extra stored columns are
ignored and never read, so column pruning still reaches the scan. Floating
point NaN is turned into NULL on ingest because the reports treat NaN as
missing.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pa_fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from campusflow.sources.schemas import SOURCES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(stored: T.StructType, declared: T.StructType, name: str) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating point column."""
    floats = {f.name for f in df.schema.fields
              if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    if not floats:
        return df
    return df.select([
        F.when(F.isnan(F.col(c)), F.lit(None)).otherwise(F.col(c)).alias(c) if c in floats
        else F.col(c)
        for c in df.columns
    ])


def _footer_problems(declared: T.StructType, name: str):
    def run(batches):
        for batch in batches:
            problems = []
            for path in batch["path"]:
                try:
                    system, file = pa_fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
                except pa.ArrowInvalid:  # a file system that Arrow doesn't know
                    continue
                with system.open_input_file(file) as stored:
                    schema = pq.read_metadata(stored).schema.to_arrow_schema()
                try:
                    check_schema(from_arrow_schema(schema, prefer_timestamp_ntz=True), declared, name)
                except SchemaMismatch as problem:
                    problems.append(f"{problem} in {path}")
            yield pd.DataFrame({"problem": problems}, dtype=str)
    return run


def check_files(spark: SparkSession, path: str, declared: T.StructType, name: str) -> None:
    """Check the footer of every file of a table, on every call: a table may
    have changed since the last read, and one file may lack what others have.

    The planner has read one footer. Those of further files are read by tasks,
    so a table of many files plans about as fast as one of a single file. On a
    file system that only Spark can open, the planner's check is the only one."""
    stored = spark.read.parquet(path)
    check_schema(stored.schema, declared, name)
    if len(stored._jdf.inputFiles()) > 1:  # counted in the JVM, which lists them anyway
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path")
        found = files.mapInPandas(_footer_problems(declared, name), "problem string").take(1)
        if found:
            raise SchemaMismatch(found[0]["problem"])


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: T.StructType | None = None, keep_nan: bool = False) -> DataFrame:
    """Read one source with its declared schema, NaN turned into NULL.

    The stored schema of every file is checked first, from the footers; the
    scan itself is given the declared schema, so only
    declared columns are read and nothing is inferred.
    """
    declared = schema or SOURCES[name]
    path = table_path(source_dir, name)
    check_files(spark, path, declared, name)
    df = spark.read.schema(declared).parquet(path)
    return df if keep_nan else nan_to_null(df)


def read_tables(spark: SparkSession, source_dir: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, source_dir, name) for name in names}
