"""Persons behind the identifiers of students, graduates and remote records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.scalars import is_white
from campusflow.operators.graph import connected_components
from campusflow.plans import reconciliation as R
from campusflow.sources.schemas import GRADUATE_EXTRACTS
from campusflow.sources.tables import read_table

PLACEHOLDER_TAX_ID = "00000000000"
#: The columns that identify a person, by source and kind of identifier.
GRADUATE_IDS = {"student": "student_code", "tax": "tax_id", "reg": "reg_no", "remote": "remote_key"}
REMOTE_IDS = {"record": "record_id", "tax": "tax_id", "remote": "remote_key"}


def identifiers(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``ids``: the identifiers of each row as 'kind:value', without missing,
    blank and placeholder ones. Repeated rows count once."""
    def text(kind: str, column: str) -> F.Column:
        value = F.col(column).cast("string")
        known = ~is_white(value) if kind != "tax" else ~is_white(value) & (value != PLACEHOLDER_TAX_ID)
        return F.when(known, F.concat(F.lit(f"{kind}:"), value))
    return rows.select(F.array_compact(F.array(*[text(*item) for item in columns.items()])).alias("ids")).distinct()


def group_identifiers(ids: DataFrame) -> DataFrame:
    """One row per identifier with its person: identifiers of one row belong
    together, and so do those of rows that share one."""
    links = ids.where(F.size("ids") > 0).select(F.array_min("ids").alias("a"), F.explode("ids").alias("b")).distinct()
    found = connected_components(links)
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("identifier_count"))
    return found.join(sizes, "component").select(
        F.substring_index("node", ":", 1).alias("id_type"), F.expr("substring(node, instr(node, ':') + 1)").alias("id_value"),
        F.col("component").alias("person_id"), "identifier_count")


def person_identity_graph(spark: SparkSession, source_dir: str) -> DataFrame:
    """All identifiers of students, graduates, registered people and remote
    records, grouped into persons."""
    sources = [identifiers(read_table(spark, source_dir, "enrolments"), {"student": "student_id", "tax": "tax_id"}),
               *[identifiers(read_table(spark, source_dir, name), GRADUATE_IDS) for name in GRADUATE_EXTRACTS],
               identifiers(R.registry_table(spark, source_dir), GRADUATE_IDS),
               identifiers(R.snapshot_of(spark, source_dir), REMOTE_IDS)]
    return group_identifiers(reduce(DataFrame.union, sources))
