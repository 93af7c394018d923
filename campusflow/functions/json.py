"""Flattening JSON documents held in a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(dtype: T.StructType, prefix: tuple[str, ...] = ()):
    for field in dtype.fields:
        path = (*prefix, field.name)
        if isinstance(field.dataType, T.StructType):
            yield from _leaves(field.dataType, path)
        else:
            yield path


def flatten_json(df: DataFrame, column: str, schema: T.DataType, records_field: str | None = None,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse ``column`` with a declared schema and return one row per record
    with nested objects as columns named with ``_`` (``u_curso_codigo``).

    With ``records_field`` the document holds an array of records under that
    field (one output row per element, with its 0-based ``position``);
    otherwise the document is itself one record. Absent fields give NULL.
    """
    parsed = F.from_json(F.col(column), schema)
    if records_field:
        rows = df.select(*keep, F.posexplode(parsed[records_field]).alias("position", "__r"))
        record_type = schema[records_field].dataType.elementType
    else:
        rows = df.select(*keep, parsed.alias("__r"))
        record_type = schema
    leaves = list(_leaves(record_type))
    cols = []
    for path in leaves:
        c = F.col("__r")
        for part in path:
            c = c[part]
        cols.append(c.alias("_".join(path)))
    extra = ["position"] if records_field else []
    return rows.select(*keep, *extra, *cols)
