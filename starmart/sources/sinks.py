"""Exports of the marts outside the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_parquet(df: DataFrame, path: str, compression: str = "snappy") -> None:
    """Write a mart to its own Parquet folder, replacing an earlier export there."""
    df.write.mode("overwrite").option("compression", compression).parquet(path)


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                connections: int = 8, batch_size: int = 10_000) -> None:
    """Replace a database table with a mart over JDBC, writing through parallel connections.

    Each of ``connections`` partitions inserts its rows over its own connection in batches of
    ``batch_size``; ``truncate`` keeps the target table's definition when the driver allows it.
    Keep ``connections`` within what the database accepts: it bounds the concurrent sessions.
    """
    props = dict(properties or {})
    (df.repartition(connections).write.mode("overwrite")
     .option("truncate", "true")
     .option("batchsize", str(batch_size))
     .option("numPartitions", str(connections))
     .jdbc(url, table, properties=props))
