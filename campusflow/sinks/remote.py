"""Keyed deletes against the remote table.

Distinct record ids are sent from the executors, one partition's ids per
task over one transport, never through the driver. A record that is
already gone counts as deleted, so a retried task or a rerun deletes each
id at most once in effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.sources.paged import transport_for


def delete_by_key(df: DataFrame, key: str = "record_id", partitions: int | None = None,
                  **options) -> None:
    """Delete every distinct non-NULL ``key`` of ``df`` from the remote table.
    ``partitions`` bounds how many tasks (so connections) run at once."""
    ids = df.select(F.col(key).alias("id")).where(F.col("id").isNotNull()).distinct()
    if partitions:
        ids = ids.repartition(partitions, "id")
    opts = {k: str(v) for k, v in options.items()}

    def send(rows):
        transport = transport_for(opts)
        for row in rows:
            transport.delete(row.id)

    ids.foreachPartition(send)
