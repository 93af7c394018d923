"""Stored tables that take small changes without being rewritten.

Rows are dealt into parts by a hash of their key. A change writes new files for
the parts it touches and then commits by one appended line of the table's log,
which names the folders that make up each part. Readers see the table before
or after a change, never between, and the other parts' files stay as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.sinks.files import exists

#: Files that the rows of one part are spread over, so that a frequent key
#: (a blank tax id) is written by several tasks.
PART_FILES = 4


class KeyedTable:
    """A table under ``path``, dealt into ``parts`` by ``key`` (NULL is a key
    like any other). ``parts`` is fixed for the table's life: choose it so that
    a part holds a few hundred MB.

    Every change has a name. A change whose name the log already holds is not
    applied again, so a caller that stopped can repeat it.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, parts: int):
        self.spark, self.path, self.key, self.parts = spark, path.rstrip("/"), key, parts

    def exists(self) -> bool:
        return exists(self.spark, f"{self.path}/log")

    def applied(self, change: str) -> bool:
        return any(row["change"] == change for row in self._log())

    def read(self) -> DataFrame:
        return self._read(self._folders())

    def create(self, rows: DataFrame) -> KeyedTable:
        """Fill the table, unless it is there already."""
        if not self.exists():
            rows.limit(0).write.mode("overwrite").parquet(f"{self.path}/columns")
            self._write(rows, "create", replaced=None)
        return self

    def add(self, rows: DataFrame, change: str) -> None:
        """Append rows; no stored file is read or rewritten."""
        if not self.applied(change):
            self._write(rows, change, replaced=None)

    def rewrite(self, keys: DataFrame, how: Callable[[DataFrame], DataFrame], change: str) -> None:
        """Replace the parts that hold one of ``keys`` by what ``how`` makes of
        them. ``how`` must leave rows with other keys alone."""
        if self.applied(change):
            return
        touched = {row[0] for row in keys.select(self._part(F.col(self.key))).distinct().collect()}
        folders = {part: folders for part, folders in self._folders().items() if part in touched}
        self._write(how(self._read(folders)), change, replaced=sorted(touched))

    def _part(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.parts)).cast("int").alias("part")

    def _log(self) -> list:
        return self.spark.read.parquet(f"{self.path}/log").orderBy("version").collect() if self.exists() else []

    def _folders(self) -> dict[int, list[str]]:
        """The folders that make up each part. The log has a line for each
        change, so its length doesn't depend on the number of rows."""
        folders: dict[int, list[str]] = {}
        for entry in self._log():
            for part in entry["replaced"] or []:
                folders.pop(part, None)
            for part in entry["written"]:
                folders.setdefault(part, []).append(f"{self.path}/{entry['folder']}/part={part}")
        return folders

    def _read(self, folders: dict[int, list[str]]) -> DataFrame:
        schema = self.spark.read.parquet(f"{self.path}/columns").schema
        paths = [path for part in sorted(folders) for path in folders[part]]
        return self.spark.read.schema(schema).parquet(*(paths or [f"{self.path}/columns"]))

    def _write(self, rows: DataFrame, change: str, replaced: list[int] | None) -> None:
        folder = f"data-{uuid.uuid4().hex[:12]}"
        dealt = rows.withColumn("part", self._part(F.col(self.key)))
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(PART_FILES))
        dealt.repartition("part", spread).write.partitionBy("part").parquet(f"{self.path}/{folder}")
        stored = exists(self.spark, f"{self.path}/{folder}")
        written = [row[0] for row in self.spark.read.parquet(f"{self.path}/{folder}").select("part").distinct().collect()] if stored else []
        line = [(len(self._log()) + 1, change, folder, replaced, written)]
        schema = "version int, change string, folder string, replaced array<int>, written array<int>"
        self.spark.createDataFrame(line, schema).coalesce(1).write.mode("append").parquet(f"{self.path}/log")
