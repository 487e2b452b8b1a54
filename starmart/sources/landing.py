"""Replaying a stored line feed into a landing folder, for streaming backfills.

Streaming jobs read delivered files from a landing folder, oldest first. To rebuild streaming
results from a feed kept as a table (a backfill, or a rerun after changing a job), the feed is
written back as ``files`` Parquet files in delivery order: rows are range-partitioned on the
order column, so file k holds the k-th slice, and each file's modification time is stamped in
the same order, which is the order a file stream takes them in.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def replay_feed(spark: SparkSession, feed: DataFrame, folder: str, files: int,
                order_by: str = "line_id") -> list[str]:
    """Write ``feed`` into the new folder ``folder`` as ``files`` ordered files; returns them.

    The range partitioning samples the order column and sorts each slice in its task; only the
    file listing (``files`` names) passes through the driver.
    """
    (feed.repartitionByRange(files, order_by).sortWithinPartitions(order_by)
     .write.mode("errorifexists").parquet(folder))
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(str(status.getPath()) for status in fs.listStatus(root)
                   if status.getPath().getName().startswith("part-"))
    start = int(time.time() * 1000) - 1000 * len(parts)
    for index, part in enumerate(parts):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(part), start + 1000 * index, -1)
    return parts


def close_feed(feed: DataFrame, folder: str, days: int = 30) -> None:
    """Deliver one line without content, ``days`` after the last arrival of ``feed``, to ``folder``.

    It moves a watermark on arrival times past all lines before it. An empty feed gets none.
    """
    last = feed.agg(F.max("arrived_at").alias("last")).where("last is not null")
    (last.select(F.lit(None).cast("long").alias("line_id"), F.lit(None).cast("string").alias("source_file"),
                 (F.col("last") + F.expr(f"INTERVAL {days} DAYS")).alias("arrived_at"),
                 F.lit(None).cast("string").alias("line"))
     .write.mode("append").parquet(folder))
