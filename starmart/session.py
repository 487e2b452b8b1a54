"""Spark session defaults for the warehouse jobs, and the shared folders they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. UTC fixes the calendar of review dates. AQE re-plans joins from
# measured sizes, splits skewed join partitions and coalesces small shuffle partitions towards
# the advisory size; with parallelismFirst off it honours that size instead of the core count.
# Streaming state (running metrics, open daily windows) lives in RocksDB, off the JVM heap and
# checkpointed incrementally. The web UI stays off.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "starmart", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the warehouse defaults.

    ``shuffle_partitions`` should be sized to the data: roughly the shuffled bytes divided by
    128-256 MiB. AQE then coalesces small partitions, so erring high is cheaper than erring low.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only when
    neither is set does it fall back to a folder inside the warehouse directory, which is shared
    storage on a cluster, and register that folder as the context's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
        root = warehouse_dir(spark).rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def new_run_id() -> str:
    """A short unique id, used to isolate the databases and folders of one job run."""
    return uuid.uuid4().hex[:12]
