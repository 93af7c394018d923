"""SQL sources read through Spark's JDBC reader.

A query is sent to the database as text; the executors open their own
connections. For a parallel read, give a numeric ``partition_column`` with
bounds: the query is then wrapped as a derived table (``query`` cannot be
combined with partitioning) and split into ``num_partitions`` ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_jdbc(spark: SparkSession, url: str, sql: str | None = None, table: str | None = None,
              properties: dict | None = None, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None,
              fetch_size: int = 10000) -> DataFrame:
    if (sql is None) == (table is None):
        raise ValueError("give exactly one of sql and table")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        source = f"({sql}) q" if sql is not None else table
        reader = (reader.option("dbtable", source)
                  .option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism))
    elif sql is not None:
        reader = reader.option("query", sql)
    else:
        reader = reader.option("dbtable", table)
    return reader.load()
