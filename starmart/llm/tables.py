"""Reading input tables, unused column names and intermediate results of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name on the storage that all executors share, for one run's table."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as checkpoint files on shared storage.

    Later steps read the files, so a lost executor does not repeat the work before them. Spark
    removes the files with the DataFrame where its reference tracking is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
