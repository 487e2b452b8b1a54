"""Snapshot tables rewritten once per micro-batch, safe to replay.

A streaming merge cannot overwrite the table it reads, and a micro-batch may run again after a
failure (its output was written but the checkpoint did not record it). Each micro-batch
therefore writes a complete new snapshot into its own folder ``v=<batch_id>``, computed from the
newest committed snapshot of an *earlier* batch. Replaying batch N rebuilds exactly the same
snapshot N, so a stop or a lost executor at any point neither loses nor double-applies a batch.
A snapshot counts once Spark has written its ``_SUCCESS`` marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, retain: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.retain = retain
        self._written: list[int] = []

    # Hadoop's FileSystem API works the same on local disks, HDFS and object stores.
    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Committed snapshot versions, oldest first."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return []
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    found.append(int(name[2:]))
        return sorted(found)

    def latest(self, before: int | None = None) -> int | None:
        candidates = [v for v in self.versions() if before is None or v < before]
        return candidates[-1] if candidates else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def write(self, df: DataFrame, version: int) -> None:
        """Write snapshot ``version`` (replacing a partial or earlier attempt of it)."""
        df.write.mode("overwrite").option("compression", "snappy").parquet(
            f"{self.root}/v={version}")
        self._written.append(version)
        self._prune()

    def _prune(self) -> None:
        """Drop old snapshots written by this object, keeping the newest ``retain``."""
        if self.retain <= 0 or len(self._written) <= self.retain:
            return
        jvm, fs = self._fs()
        for version in self._written[:-self.retain]:
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={version}"), True)
        self._written = self._written[-self.retain:]
