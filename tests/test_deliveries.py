"""Keyed upserts and year-partition refreshes of delivered lines."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from starmart.plans import deliveries, ingest
from starmart.schemas import LINE_FEED_SCHEMA, REVIEW_FIELDS
from starmart.sources.catalog import Warehouse
from tests.compare import rows_of

T0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def review_line(review_id, stars, useful, date="2024-06-30 10:00:00", business_id="b1"):
    # A made-up delivered review.
    return json.dumps({"review_id": review_id, "user_id": "u1", "business_id": business_id,
                       "stars": stars, "useful": useful, "funny": 0, "cool": 0, "text": "t",
                       "date": date})


def feed(spark, entries):
    """Line feed rows from (line_id, minutes after T0, line text)."""
    return spark.createDataFrame(
        [(lid, f"reviews/2024-07-01/part-{lid:03d}-0.json", T0 + dt.timedelta(minutes=m), text)
         for lid, m, text in entries], LINE_FEED_SCHEMA)


def raw_reviews(spark):
    return spark.createDataFrame(
        [("a", "u", "b1", 3.0, 1, 0, 0, "old", "2023-05-05 00:00:00"),
         ("a", "u", "b1", 3.0, 1, 0, 0, "old", "2023-05-05 00:00:00"),
         ("k", "u", "b2", 2.0, 0, 0, 0, "keep", "2020-01-01 00:00:00"),
         (None, "u", "b2", 1.0, 0, 0, 0, "no id", "2021-01-01 00:00:00")],
        "review_id string, user_id string, business_id string, stars double, useful bigint, "
        "funny bigint, cool bigint, text string, date string")


def test_review_upsert_replaces_all_copies_inserts_once_and_is_idempotent(spark):
    wh = Warehouse.isolated(spark)
    ingest.ingest_reviews(wh, raw_reviews(spark), preview_rows=0)
    lines = feed(spark, [
        (1, 5, review_line("a", 4, 7)),
        (2, 9, review_line("a", 5, 9)),        # latest arrival for "a" wins
        (3, 1, review_line("c", 2, 1)),
        (4, 2, review_line("c", 3, 2)),        # later arrival for "c" wins
        (5, 3, '{"review_id": "a", "stars": 1'),  # corrupt, ignored
    ])
    merged = deliveries.apply_review_delivery(wh, lines)
    rows = merged.select(*REVIEW_FIELDS).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.review_id, []).append(r)
    assert len(by_id["a"]) == 2 and all(r.stars == 5.0 and r.useful == 9 for r in by_id["a"])
    assert len(by_id["c"]) == 1 and by_id["c"][0].stars == 3.0
    assert by_id["k"][0].text == "keep"
    assert len(by_id[None]) == 1 and by_id[None][0].text == "no id"
    first = rows_of(merged.toPandas())
    again = deliveries.apply_review_delivery(wh, lines)
    assert rows_of(again.toPandas()) == first


def test_business_upsert_in_place(spark, sf001):
    from starmart import jobs
    wh = Warehouse.isolated(spark)
    ingest.ingest_businesses(wh, jobs.raw_businesses(spark, sf001), preview_rows=0)
    lines = jobs.business_line_feed(spark, sf001)
    first = rows_of(deliveries.apply_business_delivery(wh, lines).toPandas())
    second = rows_of(deliveries.apply_business_delivery(wh, lines).toPandas())
    assert first == second
    assert spark.table(wh.raw("businesses")).count() == len(first)


def _partition_files(root):
    found = {}
    for folder, _, files in os.walk(root):
        for name in files:
            if not name.startswith(".") and not name.startswith("_"):
                path = os.path.join(folder, name)
                found[path] = os.stat(path).st_mtime_ns
    return found


def test_year_refresh_touches_only_those_partitions(spark):
    wh = Warehouse.isolated(spark)
    raw = raw_reviews(spark).union(spark.createDataFrame(
        [("old24", "u", "b1", 4.0, 0, 0, 0, "2024 row", "2024-02-02 00:00:00")],
        raw_reviews(spark).schema))
    table = ingest.ingest_reviews(wh, raw, preview_rows=0).table
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.raw('reviews')}") \
        .where(F.col("col_name") == "Location").collect()[0].data_type.replace("file:", "")
    before = _partition_files(location)
    lines = feed(spark, [(1, 0, review_line("n1", 5, 0, date="2024-06-01 00:00:00")),
                         (2, 1, review_line("n2", 4, 0, date="2019-01-01 00:00:00"))])
    result = deliveries.refresh_review_years(wh, lines, years=(2024,))
    got = sorted((r.review_id or "", r.review_year) for r in result.collect())
    assert got == [("", 2021), ("a", 2023), ("a", 2023), ("k", 2020), ("n1", 2024)]
    after = _partition_files(location)
    untouched = {p: m for p, m in before.items() if "review_year=2024" not in p}
    assert all(after.get(p) == m for p, m in untouched.items())
    assert table.count() == 5


def test_year_refresh_without_delivered_rows_empties_the_year(spark):
    wh = Warehouse.isolated(spark)
    ingest.ingest_reviews(wh, raw_reviews(spark), preview_rows=0)
    lines = feed(spark, [(1, 0, review_line("n1", 5, 0, date="2024-06-01 00:00:00"))])
    result = deliveries.refresh_review_years(wh, lines, years=(2023, 2024))
    got = sorted((r.review_id or "", r.review_year) for r in result.collect())
    assert got == [("", 2021), ("k", 2020), ("n1", 2024)]
