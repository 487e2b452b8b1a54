"""Structured Streaming jobs over the delivered review line feed.

The feed is a folder that delivered Parquet files land in (``line_id``, ``source_file``,
``arrived_at``, ``line``). Every job keeps its progress in a checkpoint under the cluster's
checkpoint folder, so a stopped or failed job resumes where it left off:

* ingest      - valid lines appended to a review_year-partitioned table, unreadable lines to a
                quarantine table (file sinks: exactly-once through their commit logs);
* upsert      - each micro-batch merged by review_id into a replay-safe snapshot of the
                delivered winners, which the review table is read through;
* metrics     - running per-business counts and mean stars in the state store, published to a
                snapshot table per micro-batch;
* daily counts - in-time reviews per review day, counted batch by batch; a watermark on arrival times marks
                days as closed and drops nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.timestamps import utc_day
from starmart.operators.merge import latest_per_key, upsert
from starmart.plans.deliveries import DELIVERY_ORDER
from starmart.schemas import LINE_FEED_SCHEMA, REVIEW_FIELDS
from starmart.sources.lines import corrupt_lines, review_line_records
from starmart.streaming.versioned import SnapshotTable

INGEST_COLUMNS = ("line_id",) + REVIEW_FIELDS
# Schema of the ingested table, so reading it never depends on partition-value inference.
INGESTED_REVIEW_SCHEMA = ("line_id bigint, review_id string, user_id string, business_id string, "
                          "stars float, useful int, funny int, cool int, text string, "
                          "review_date timestamp, review_year int")
STAMP_COLUMNS = ("_applied_at", "_applied_line")


def read_line_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of delivered lines from the Parquet files landing in ``folder``.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(LINE_FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")


# -- ingest ------------------------------------------------------------------------------------

@dataclass
class IngestStreams:
    table: StreamingQuery
    quarantine: StreamingQuery

    def await_all(self) -> None:
        self.table.awaitTermination()
        self.quarantine.awaitTermination()


def start_review_ingest(lines: DataFrame, table_path: str, quarantine_path: str,
                        checkpoint: str, available_now: bool = True) -> IngestStreams:
    """Append valid lines as typed rows to a review_year-partitioned table; quarantine the rest.

    Two queries read the same feed, each with its own checkpoint and an exactly-once file sink,
    so neither a restart nor a replayed micro-batch loses or repeats a line.
    """
    records = review_line_records(lines)
    table = _trigger(
        records.where(F.col("json_valid")).select(*INGEST_COLUMNS)
        .writeStream.format("parquet").outputMode("append")
        .partitionBy("review_year")
        .option("checkpointLocation", f"{checkpoint}/table"),
        available_now).start(table_path)
    quarantine = _trigger(
        corrupt_lines(lines).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{checkpoint}/quarantine"),
        available_now).start(quarantine_path)
    return IngestStreams(table, quarantine)


# -- upsert ------------------------------------------------------------------------------------

def merge_if_newer(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge delivered winners into a stamped table of earlier winners (one row per review_id).

    A review already present is replaced only when the incoming (arrived_at, line_id) is greater
    than the stamp of the delivery applied before, so a line that arrives late with an earlier
    arrival time never wins.
    """
    columns = list(REVIEW_FIELDS) + list(STAMP_COLUMNS)
    stamps = current.select("review_id", F.struct(*[F.col(c).alias(f"_cur{c}")
                                                   for c in STAMP_COLUMNS]).alias("_cur"))
    newer = (incoming.join(stamps, on="review_id", how="left")
             .where(F.col("_cur").isNull()
                    | (F.struct("_applied_at", "_applied_line") > F.col("_cur")))
             .select(*columns))
    return upsert(current.select(*columns), newer, "review_id", columns)


WINNER_SCHEMA = ("review_id string, user_id string, business_id string, stars float, "
                 "useful int, funny int, cool int, text string, review_date timestamp, "
                 "review_year int, _applied_at timestamp, _applied_line bigint")


def start_review_upsert(spark: SparkSession, lines: DataFrame, snapshots: SnapshotTable,
                        checkpoint: str, quarantine_path: str,
                        available_now: bool = True) -> StreamingQuery:
    """Merge every micro-batch of delivered lines, by review_id, into the delivered winners.

    The winners hold, per review_id, the delivered version that wins (greatest arrival time,
    then line id) with its stamp. Snapshot N = merge(newest committed snapshot before N, batch N),
    so a replayed batch rebuilds the same snapshot, and its cost grows with the delivered ids,
    not with the review table. Unreadable lines of batch N go to the quarantine folder
    ``batch_id=N``, which a replay overwrites with the same lines.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        # Parsed once, used by both outputs of the micro-batch.
        records = review_line_records(batch, keep_line=True).persist()
        try:
            (records.where(~F.col("json_valid")).select("line_id", "source_file", "arrived_at",
                                                        "line")
             .write.mode("overwrite").option("compression", "snappy")
             .parquet(f"{quarantine_path.rstrip('/')}/batch_id={batch_id}"))
            valid = (records.where(F.col("json_valid"))
                     .withColumn("_applied_at", F.col("arrived_at"))
                     .withColumn("_applied_line", F.col("line_id")))
            winners = latest_per_key(valid, "review_id", DELIVERY_ORDER,
                                     list(REVIEW_FIELDS) + list(STAMP_COLUMNS))
            previous = snapshots.latest(before=batch_id)
            current = (spark.createDataFrame([], WINNER_SCHEMA) if previous is None
                       else snapshots.read(previous))
            snapshots.write(merge_if_newer(current, winners), batch_id)
        finally:
            records.unpersist()

    return _trigger(
        lines.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{checkpoint}/upsert"),
        available_now).start()


def upserted_reviews(snapshots: SnapshotTable, base_reviews: DataFrame) -> DataFrame:
    """The review table after every committed micro-batch: the bulk rows merged with the winners.

    Every bulk row whose review_id won a delivery is replaced by it (all copies), the other
    bulk rows stay, and delivered reviews unknown to the bulk table are added once. Folding the
    winners into the stored table (a batch upsert) compacts it.
    """
    version = snapshots.latest()
    if version is None:
        return base_reviews.select(*REVIEW_FIELDS)
    return upsert(base_reviews.select(*REVIEW_FIELDS),
                  snapshots.read(version).select(*REVIEW_FIELDS), "review_id", REVIEW_FIELDS)


# -- running metrics ---------------------------------------------------------------------------

METRIC_COLUMNS = ("business_id", "n_reviews", "avg_stars")


def start_business_metrics(spark: SparkSession, lines: DataFrame, snapshots: SnapshotTable,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running review count and mean stars per business, kept in Spark's state store.

    The aggregation runs in update mode: each micro-batch emits the full running values of the
    businesses it touched, which replace those rows in the published snapshot.
    """
    running = (review_line_records(lines)
               .where(F.col("json_valid") & F.col("business_id").isNotNull())
               .groupBy("business_id")
               .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars")))
    empty = spark.createDataFrame([], "business_id string, n_reviews bigint, avg_stars double")

    def publish(batch: DataFrame, batch_id: int) -> None:
        previous = snapshots.latest(before=batch_id)
        current = empty if previous is None else snapshots.read(previous)
        snapshots.write(upsert(current, batch.select(*METRIC_COLUMNS), "business_id",
                               METRIC_COLUMNS), batch_id)

    return _trigger(
        running.writeStream.outputMode("update").foreachBatch(publish)
        .option("checkpointLocation", f"{checkpoint}/metrics"),
        available_now).start()


def business_metrics(spark: SparkSession, snapshots: SnapshotTable) -> DataFrame:
    version = snapshots.latest()
    if version is None:
        return spark.createDataFrame([], "business_id string, n_reviews bigint, avg_stars double")
    return snapshots.read(version).select(*METRIC_COLUMNS)


# -- daily counts ------------------------------------------------------------------------------

DAILY_SCHEMA = "review_day date, n_reviews bigint, latest_arrival timestamp"
#: Days after a review day on which its lines still count.
ACCEPT_DAYS = 3


def start_daily_review_counts(lines: DataFrame, table_path: str, checkpoint: str,
                              accept_days: int = ACCEPT_DAYS, available_now: bool = True) -> StreamingQuery:
    """Count in-time reviews per review day (UTC), batch by batch.

    A line counts if it arrives before the end of the ``accept_days``-th day after its review day. That depends on
    the line alone: neither batches, nor the order of lines, nor a wrong time on another line change it. A
    batch's counts lie in a folder named after it, which a repeated batch writes anew. They also hold the
    batch's latest arrival, by which ``review_day_states`` closes days.
    """
    def count(batch: DataFrame, number: int) -> None:
        day = utc_day(F.col("review_date"))
        in_time = F.col("arrived_at") < _utc_midnight(F.date_add(day, accept_days + 1))
        # Lines that do not count stay in a group without a day: they too tell how far the feed has come.
        (review_line_records(batch).select("arrived_at", F.when(F.col("json_valid") & in_time, day).alias("review_day"))
         .groupBy("review_day").agg(F.count("review_day").alias("n_reviews"), F.max("arrived_at").alias("latest_arrival"))
         .coalesce(1).write.mode("overwrite").parquet(f"{table_path}/batch_id={number}"))

    return _trigger(lines.writeStream.foreachBatch(count).option("checkpointLocation", f"{checkpoint}/daily"),
                    available_now).start()


def _utc_midnight(day: Column) -> Column:
    """The instant a UTC day starts, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def review_day_states(spark: SparkSession, table_path: str, accept_days: int = ACCEPT_DAYS,
                      disorder: str = "7 days") -> DataFrame:
    """Reviews per review day so far, and whether the day is ``closed``.

    The watermark trails the latest arrival by ``disorder``, the most that arrivals usually run out of order.
    It closes a day once no line that still counts is expected. It drops nothing: a line that comes even later
    than that is still added to its day.
    """
    batches = spark.read.schema(DAILY_SCHEMA).parquet(table_path)
    day = F.col("review_day")
    return (batches.groupBy("review_day").agg(F.sum("n_reviews").alias("n_reviews"), F.max("latest_arrival").alias("latest"))
            .withColumn("watermark", F.max("latest").over(Window.partitionBy(F.lit(0))) - F.expr(f"INTERVAL {disorder}"))
            .where("n_reviews > 0")
            .select("review_day", _utc_midnight(day).alias("window_start"), _utc_midnight(F.date_add(day, 1)).alias("window_end"),
                    "n_reviews", (F.col("watermark") >= _utc_midnight(F.date_add(day, accept_days + 1))).alias("closed")))


def daily_review_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Reviews per review day, of open and closed days."""
    return review_day_states(spark, table_path).drop("closed")
