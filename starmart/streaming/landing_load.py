"""Loading delivered JSON Lines files from a landing folder, each exactly once.

A landing folder holds ``reviews/...`` and ``businesses/...`` files. Spark's file stream remembers in its
checkpoint which ones were loaded. Each run loads what is new in batches; a batch's rows lie in folders named
after it, which a repeated batch writes anew, so a stop at any point neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.schemas import BUSINESS_FIELDS, REVIEW_FIELDS
from starmart.sources.lines import business_line_records, review_line_records

PLACE = ("source_file", "line_number")
QUARANTINE_SCHEMA = "feed string, source_file string, line_number bigint, line string"


def _numbered(lines: DataFrame) -> DataFrame:
    """``lines`` with ``line_number``, their place in their file from 1.

    A large file is read in blocks by several tasks. Within a block rows have rising ids; the lines of the
    blocks before it are counted.
    """
    rows = lines.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    blocks = rows.groupBy("source_file", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_file").orderBy("block")) - F.col("n")
    blocks = blocks.select("source_file", "block", "first", before.alias("before"))
    return rows.join(blocks, ["source_file", "block"]).withColumn(
        "line_number", F.col("row") - F.col("first") + F.col("before") + 1).drop("row", "first", "before", "block")


def load_landing_folder(spark: SparkSession, folder: str, store: str, checkpoint: str,
                        files_per_batch: int = 1000) -> None:
    """Load the files of ``folder`` that no earlier run has loaded into the tables under ``store``.

    ``store`` gets the folders ``reviews`` and ``businesses`` with typed rows, and ``quarantine`` with every line that
    is not exactly one JSON object. All rows name their file and line. Only a line feed ends a line.
    """
    name = folder.rstrip("/").rsplit("/", 1)[-1]
    files = (spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("maxFilesPerTrigger", str(files_per_batch))
             # Without a limit on their age, files count as new whatever time stamps their sender gave them.
             .option("maxFileAge", "1000000d").load(folder))
    # The path is encoded as in an address, but for plus signs.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = files.select(
        F.substring_index(path, f"/{name}/", -1).alias("source_file"), F.col("value").alias("line"),
        F.col("_metadata.file_block_start").alias("block"), F.col("_metadata.file_modification_time").alias("arrived_at"))

    def load(batch: DataFrame, number: int) -> None:
        rows = _numbered(batch).withColumn("line_id", F.col("line_number"))
        feeds = {"reviews": (review_line_records, REVIEW_FIELDS), "businesses": (business_line_records, BUSINESS_FIELDS)}
        unread = None
        for feed, (parse, fields) in feeds.items():
            own = rows.where(F.col("source_file").startswith(f"{feed}/"))
            records = parse(own, keep_line=True).withColumnRenamed("line_id", "line_number")
            records.where("json_valid").select(*PLACE, *fields).write.mode("overwrite").parquet(f"{store}/{feed}/batch_id={number}")
            bad = records.where("not json_valid").select(F.lit(feed).alias("feed"), *PLACE, "line")
            unread = bad if unread is None else unread.unionByName(bad)
        unread.write.mode("overwrite").parquet(f"{store}/quarantine/batch_id={number}")

    lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def quarantined_lines(spark: SparkSession, store: str) -> DataFrame:
    """Every line that could not be read, with its feed, file and line number."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{store}/quarantine").select("feed", *PLACE, "line")
