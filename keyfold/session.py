"""Session-level helpers: the shared work folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The cluster names this folder; every executor can read and write it. It
    is also registered as the checkpoint folder of the context when that is
    not yet done. Only a local-mode session without the setting gets a
    private temporary folder, because there the machine is the whole cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="keyfold-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/keyfold/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return the copy.

    Used where one result is read twice and both reads must see the same
    rows (positions taken from partition ids), and to keep a retried task
    from recomputing a long plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Settings for large clusters: adaptive execution re-plans from shuffle
# statistics, coalescing small partitions and splitting skewed join
# partitions; input splits and shuffle targets of 256 MB keep tasks in
# memory; the shuffle-partition ceiling is a bound that AQE coalesces down.
# Streaming state (seen row ids for replay removal, one row per key of the
# running aggregates) lives in RocksDB on executor disk rather than on the
# JVM heap, and is checkpointed as changelogs. These must be in place
# before a streaming query first starts with a given checkpoint.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_cluster_settings(
    spark: SparkSession, overrides: dict[str, str] | None = None, shuffle_partitions: int = 20_000
) -> None:
    """Apply :data:`CLUSTER_SETTINGS` (plus ``overrides``) to a running session.

    ``shuffle_partitions`` should be about the bytes of the largest shuffle divided by
    256 MB: 20,000 suits 5 TB, and 100 TB shuffled whole need 400,000.
    """
    settings = {**CLUSTER_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(overrides or {})}
    for key, value in settings.items():
        spark.conf.set(key, value)
    checkpoint_root(spark)
