"""Session settings and the shared folder jobs write to.

Jobs write tables and lineage cuts under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster). Nothing here picks a machine-local folder by itself.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: a UTC clock (timestamps are zone-less), adaptive execution with
# skew-join splitting (one user, product or order can hold a large share of rows), Arrow, and
# RocksDB for streaming state (de-duplication keeps every seen key, which outgrows executor heap).
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


# Target size of one task's share of data: large enough to amortise task start-up, small enough to
# sort and hash in executor memory without heavy spilling.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def sizing_conf(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for a job reading ``input_bytes``: enough initial shuffle partitions that
    each holds about ``target_partition_bytes`` (adaptive execution coalesces the small ones) and
    scan splits of the same size. The shuffle size is taken as the input size, the upper bound for
    the loads' joins and merges, which shuffle at most what they read."""
    partitions = max(200, -(-int(input_bytes) // int(target_partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
    }


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings jobs expect (time zone, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints: ``spark.checkpoint.dir``.

    ``SparkContext.setCheckpointDir`` and the ``spark.checkpoint.dir`` setting both count. When
    neither is set and Spark runs in local mode (one machine, as in tests), a new folder under the
    system's temporary directory is taken and set as the checkpoint folder; on a cluster the folder
    must be named, since a machine-local folder is not visible to other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="lakeload-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return folder.rstrip("/")
