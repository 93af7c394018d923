"""Keyed writes to a database table through JDBC.

Spark writes each partition in its own transaction and may retry a task, so
changes that must land at once are first written to a staging table (in
parallel, replaced on retry) and then applied with one set-based statement
run by the caller's ``execute`` callable (e.g. a DB-API cursor's
``execute``): one ``INSERT ... SELECT`` for appends, one ``MERGE`` for
updates. Keys are de-duplicated before the ``MERGE``, which rejects a
target row matched twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def _write(df: DataFrame, url: str, table: str, mode: str, properties: dict | None,
           batch_size: int) -> None:
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)


def append_rows(df: DataFrame, url: str, table: str, properties: dict | None = None,
                staging_table: str | None = None, execute: Callable[[str], object] | None = None,
                batch_size: int = 10000) -> None:
    """Insert rows. With a staging table and ``execute`` the insert is one
    statement, so either all rows land or none."""
    if staging_table is None:
        _write(df, url, table, "append", properties, batch_size)
        return
    if execute is None:
        raise ValueError("a staging table needs an execute callable")
    _write(df, url, staging_table, "overwrite", properties, batch_size)
    cols = ", ".join(df.columns)
    execute(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging_table}")


def merge_statement(table: str, staging_table: str, keys: Sequence[str],
                    cols: Sequence[str]) -> str:
    on = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols)
    return (f"MERGE INTO {table} t USING {staging_table} s ON ({on}) "
            f"WHEN MATCHED THEN UPDATE SET {sets}")


def update_by_key(df: DataFrame, url: str, table: str, keys: Sequence[str],
                  cols: Sequence[str], staging_table: str, execute: Callable[[str], object],
                  properties: dict | None = None, batch_size: int = 10000) -> None:
    """Set ``cols`` on the target rows matching ``keys``, in one MERGE."""
    changes = df.select(*keys, *cols).dropDuplicates(list(keys))
    _write(changes, url, staging_table, "overwrite", properties, batch_size)
    execute(merge_statement(table, staging_table, keys, cols))
