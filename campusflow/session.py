"""Session helpers shared by jobs, scripts and tests."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins at runtime
# (broadcasting a side only when its measured size is under the threshold)
# and splits skewed shuffle partitions, e.g. the NULL or placeholder keys
# that concentrate in one partition.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Sizing for a large cluster (hundreds of executors, tens of TB per job).
# Shuffles start with many partitions and adaptive execution coalesces them
# to ~256 MB each, so a stage neither spills from oversized partitions nor
# drowns in tiny tasks; scans split files at 256 MB; a shuffle partition over
# 5x the median and 512 MB is split (the NULL or placeholder key of a join);
# streaming state checkpoints only RocksDB changelogs, not whole snapshots.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def build_session(app_name: str = "campusflow", master: str | None = None,
                  conf: dict[str, str] | None = None, cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect;
    ``cluster`` adds the large-cluster sizing."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    base = {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}
    for key, value in {**base, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write lineage-cutting tables and streaming progress under it, so it
    must be a location every executor can reach (HDFS, object store, NFS).
    """
    try:
        sc = spark.sparkContext
    except Exception:  # a Spark Connect session has no local context
        sc = None
    path = spark.conf.get("spark.checkpoint.dir", None) or (sc and sc.getCheckpointDir())
    if not path:
        # Unset: fall back to a folder beside the session's warehouse, which a
        # cluster keeps on shared storage.
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_campusflow_work"
    if sc is not None and not sc.getCheckpointDir():
        # Dataset.checkpoint() writes under the context's checkpoint folder.
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
