"""Streaming jobs: results equal the batch rules, across stops and restarts."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starmart import jobs, streaming
from starmart.plans import deliveries
from starmart.schemas import LINE_FEED_SCHEMA
from starmart.sources import landing, lines
from tests.compare import rows_of


def land(feed_df, folder, part):
    """Deliver a slice of a feed as one more Parquet file in the landing folder."""
    feed_df.coalesce(1).write.mode("append").parquet(folder)


def slices(feed_df, n):
    ids = sorted(r.line_id for r in feed_df.select("line_id").collect())
    bounds = [ids[len(ids) * k // n] for k in range(n)] + [ids[-1] + 1]
    return [feed_df.where((F.col("line_id") >= lo) & (F.col("line_id") < hi))
            for lo, hi in zip(bounds, bounds[1:])]


def test_ingest_survives_restart(spark, sf001, scratch_dir):
    feed_df = jobs.review_line_feed(spark, sf001)
    parts = slices(feed_df, 3)
    folder, out, ck = f"{scratch_dir}/landing", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    land(parts[0], folder, 0)
    land(parts[1], folder, 1)
    stream = lambda: streaming.read_line_stream(spark, folder, max_files_per_trigger=1)
    streaming.start_review_ingest(stream(), f"{out}/reviews", f"{out}/quarantine", ck).await_all()
    land(parts[2], folder, 2)
    streaming.start_review_ingest(stream(), f"{out}/reviews", f"{out}/quarantine", ck).await_all()
    streaming.start_review_ingest(stream(), f"{out}/reviews", f"{out}/quarantine", ck).await_all()
    got = spark.read.parquet(f"{out}/reviews")
    expected = (lines.review_line_records(feed_df).where("json_valid")
                .select(*streaming.review_stream.INGEST_COLUMNS))
    assert rows_of(got.select(*expected.columns).toPandas()) == rows_of(expected.toPandas())
    corrupt = spark.read.parquet(f"{out}/quarantine")
    assert corrupt.count() == lines.corrupt_lines(feed_df).count()


def test_stream_upsert_equals_batch_merge_across_restarts(spark, sf001, scratch_dir):
    base = jobs.staged(spark, sf001)[1]
    feed_df = jobs.review_line_feed(spark, sf001)
    folder, ck = f"{scratch_dir}/landing", f"{scratch_dir}/ck"
    snapshots = streaming.SnapshotTable(spark, f"{scratch_dir}/snapshots")
    for i, part in enumerate(slices(feed_df, 3)):
        land(part, folder, i)
        stream = streaming.read_line_stream(spark, folder, max_files_per_trigger=1)
        streaming.start_review_upsert(spark, stream, snapshots, ck,
                                      f"{scratch_dir}/quarantine").awaitTermination()
    got = streaming.upserted_reviews(snapshots, base)
    expected = deliveries.merge_review_lines(base, feed_df)
    assert rows_of(got.toPandas()) == rows_of(expected.toPandas())
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine").select("line_id")
    assert rows_of(quarantined.toPandas()) == rows_of(
        lines.corrupt_lines(feed_df).select("line_id").toPandas())


def test_late_line_with_earlier_arrival_does_not_win(spark, scratch_dir):
    def line(stars):
        # A made-up delivered review.
        return json.dumps({"review_id": "x", "business_id": "b", "user_id": "u", "stars": stars,
                           "date": "2024-07-01 00:00:00"})
    t = dt.datetime(2024, 7, 2, tzinfo=dt.timezone.utc)
    first = spark.createDataFrame([(10, "f1", t, line(5))], LINE_FEED_SCHEMA)
    late = spark.createDataFrame([(11, "f2", t - dt.timedelta(hours=1), line(1))], LINE_FEED_SCHEMA)
    schema = ("review_id string, user_id string, business_id string, stars float, useful int, "
              "funny int, cool int, text string, review_date timestamp, review_year int")
    base = spark.createDataFrame([], schema)
    folder, ck = f"{scratch_dir}/landing", f"{scratch_dir}/ck"
    snapshots = streaming.SnapshotTable(spark, f"{scratch_dir}/snapshots")
    for i, part in enumerate((first, late)):
        land(part, folder, i)
        stream = streaming.read_line_stream(spark, folder, max_files_per_trigger=1)
        streaming.start_review_upsert(spark, stream, snapshots, ck,
                                      f"{scratch_dir}/quarantine").awaitTermination()
    [row] = streaming.upserted_reviews(snapshots, base).collect()
    assert row.stars == 5.0


def test_running_metrics_equal_batch_aggregate(spark, sf001, scratch_dir):
    feed_df = jobs.review_line_feed(spark, sf001)
    folder, ck = f"{scratch_dir}/landing", f"{scratch_dir}/ck"
    snapshots = streaming.SnapshotTable(spark, f"{scratch_dir}/metrics")
    for i, part in enumerate(slices(feed_df, 2)):
        land(part, folder, i)
        stream = streaming.read_line_stream(spark, folder, max_files_per_trigger=1)
        streaming.start_business_metrics(spark, stream, snapshots, ck).awaitTermination()
    got = streaming.business_metrics(spark, snapshots)
    expected = (lines.review_line_records(feed_df)
                .where(F.col("json_valid") & F.col("business_id").isNotNull())
                .groupBy("business_id")
                .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("avg_stars")))
    assert rows_of(got.toPandas()) == rows_of(expected.toPandas())


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def test_daily_counts_depend_on_arrival_alone(spark, scratch_dir):
    def line(date):
        # A made-up delivered review.
        return json.dumps({"review_id": "r", "business_id": "b", "stars": 4, "date": date})
    feed = [
        (1, "f1", utc(2024, 7, 1, 12), line("2024-07-01 10:00:00")),
        (2, "f1", utc(2024, 7, 4, 23, 59), line("2024-07-01 10:00:00")),  # the last minute it may
        (3, "f1", utc(2024, 7, 5), line("2024-07-01 10:00:00")),          # too late
        (4, "f2", utc(2024, 7, 6), line("2099-01-01 00:00:00")),          # dated after its arrival
        (5, "f2", utc(2024, 7, 4), line("2024-07-03 23:59:59")),          # arrives out of order
        (6, "f3", utc(2024, 7, 20), "{"),                                 # unreadable
        (7, "f3", utc(2024, 7, 20), line("2024-07-19")),
        (8, "f3", utc(2024, 7, 20), line(None)),
    ]
    expected = {"2024-07-01": 2, "2024-07-03": 1, "2024-07-19": 1, "2099-01-01": 1}
    for name, cuts in (("one", [0, 8]), ("many", [0, 1, 3, 4, 6, 8])):
        folder, out, ck = (f"{scratch_dir}/{name}/{part}" for part in ("landing", "out", "ck"))
        run = lambda: streaming.start_daily_review_counts(
            streaming.read_line_stream(spark, folder), out, ck).awaitTermination()
        for start, stop in zip(cuts, cuts[1:]):
            land(spark.createDataFrame(feed[start:stop], LINE_FEED_SCHEMA), folder, start)
            run()  # a stop and a restart after every delivery
        landing.close_feed(spark.createDataFrame(feed, LINE_FEED_SCHEMA), folder)
        run()
        run()
        got = {str(r.review_day): r.n_reviews for r in streaming.daily_review_counts(spark, out).collect()}
        assert got == expected


def test_wrong_arrival_times_lose_no_other_line(spark, scratch_dir):
    line = json.dumps({"review_id": "r", "date": "2024-07-01"})  # a made-up delivered review
    feed = [(n, "f", utc(2024, 7, 2), line) for n in range(10)]
    feed.insert(3, (98, "f", utc(2099, 1, 1), line))
    # Thirty days behind what was delivered before them.
    feed += [(n, "f", utc(2024, 6, 2), json.dumps({"review_id": "r", "date": "2024-06-01"})) for n in range(20, 25)]
    for cuts in ([0, 16], [0, 4, 5, 12, 16], list(range(0, 17, 2))):
        folder, out, ck = (f"{scratch_dir}/{len(cuts)}/{part}" for part in ("landing", "out", "ck"))
        for start, stop in zip(cuts, cuts[1:]):
            land(spark.createDataFrame(feed[start:stop], LINE_FEED_SCHEMA), folder, start)
            streaming.start_daily_review_counts(streaming.read_line_stream(spark, folder), out, ck).awaitTermination()
        assert {str(r.review_day): r.n_reviews for r in streaming.daily_review_counts(spark, out).collect()} == {
            "2024-07-01": 10, "2024-06-01": 5}


def test_days_close_by_watermark(spark, scratch_dir):
    rows = [(1, "f", utc(2024, 7, 1, 9), json.dumps({"date": "2024-07-01"})), (2, "f", utc(2024, 7, 13), json.dumps({"date": "2024-07-12"}))]
    land(spark.createDataFrame(rows, LINE_FEED_SCHEMA), f"{scratch_dir}/in", 0)
    streaming.start_daily_review_counts(streaming.read_line_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/ck").awaitTermination()
    states = streaming.review_day_states(spark, f"{scratch_dir}/out").collect()
    assert {str(r.review_day): r.closed for r in states} == {"2024-07-01": True, "2024-07-12": False}


def test_replay_keeps_line_order_across_files(spark, sf001, scratch_dir):
    feed_df = jobs.review_line_feed(spark, sf001)
    parts = landing.replay_feed(spark, feed_df, f"{scratch_dir}/landing", 5)
    assert len(parts) == 5
    bounds = [spark.read.parquet(p).agg(F.min("line_id"), F.max("line_id")).first() for p in parts]
    assert all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))
    assert sum(spark.read.parquet(p).count() for p in parts) == feed_df.count()


def test_daily_counts_job_equals_a_batch_count(spark, sf001):
    records = (lines.review_line_records(jobs.review_line_feed(spark, sf001))
               .where("json_valid and review_date is not null").select("review_date", "arrived_at").collect())
    truth = {}
    for review_date, arrived_at in records:
        day = review_date.date()
        if arrived_at < dt.datetime.combine(day, dt.time()) + dt.timedelta(days=4):
            truth[day] = truth.get(day, 0) + 1
    zone = spark.conf.get("spark.sql.session.timeZone")
    for batches, session_zone in ((4, zone), (7, "America/Los_Angeles")):
        spark.conf.set("spark.sql.session.timeZone", session_zone)
        try:
            got = {r.review_day: r.n_reviews
                   for r in jobs.stream_daily_review_counts(spark, sf001, batches=batches).collect()}
        finally:
            spark.conf.set("spark.sql.session.timeZone", zone)
        assert got == truth


def test_stream_upsert_job_stores_the_merged_table(spark, sf0001):
    got = jobs.stream_review_upsert(spark, sf0001)
    assert rows_of(got.toPandas()) == rows_of(jobs.review_upsert(spark, sf0001).select(*got.columns).toPandas())


@pytest.mark.parametrize("job", [jobs.stream_review_lines_ingest, jobs.stream_review_upsert, jobs.stream_business_review_metrics,
                                 jobs.stream_daily_review_counts], ids=lambda job: job.__name__)
def test_stream_jobs_go_on_at_their_root(spark, sf0001, scratch_dir, job):
    whole = rows_of(job(spark, sf0001).toPandas())
    for _ in range(2):  # the second run finds every line counted
        assert rows_of(job(spark, sf0001, root=f"{scratch_dir}/{job.__name__}").toPandas()) == whole
