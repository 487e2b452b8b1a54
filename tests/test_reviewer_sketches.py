"""Estimates of distinct reviewers through a delivery, against exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import deliveries, ingest, reviewer_sketches
from starmart.schemas import REVIEW_FIELDS
from starmart.sources.catalog import Warehouse
from tests.compare import rows_of


@pytest.fixture(scope="module", params=["sf001", "odd"])
def updated(spark, request):
    """A warehouse before and after a delivery: (warehouse, lines, estimates)."""
    folder = request.getfixturevalue(request.param)
    wh = Warehouse.isolated(spark)
    ingest.ingest_reviews(wh, jobs.raw_reviews(spark, folder), preview_rows=0)
    reviewer_sketches.store_summaries(wh)
    lines = jobs.review_line_feed(spark, folder)
    return wh, lines, reviewer_sketches.audience(reviewer_sketches.apply_delivery(wh, lines)).toPandas()


def test_estimates_stay_within_five_percent(spark, updated):
    wh, _, found = updated
    users: dict = {}
    for r in spark.table(wh.raw("reviews")).where("business_id is not null and review_year is not null").collect():
        count, names = users.setdefault((r["business_id"], r["review_year"]), [0, set()])
        users[r["business_id"], r["review_year"]][0] = count + 1
        names |= {r["user_id"]} - {None}
    assert len(found) == len(users)
    for row in found.itertuples():
        count, names = users[row.business_id, row.review_year]
        so_far = set().union(*(names for (key, year), (_, names) in users.items() if key == row.business_id and year <= row.review_year))
        assert row.n_reviews == count and abs(row.approx_reviewers - len(names)) <= 0.05 * len(names)
        assert abs(row.approx_reviewers_to_date - len(so_far)) <= 0.05 * len(so_far)


def test_a_delivery_applied_again_touches_no_year(spark, updated):
    wh, lines, found = updated
    assert reviewer_sketches.touched_years(spark.table(wh.raw("reviews")), lines) == []
    again = reviewer_sketches.audience(reviewer_sketches.apply_delivery(wh, lines)).toPandas()
    assert rows_of(again) == rows_of(found)


def test_only_touched_years_are_read_again(spark, sf0001, monkeypatch):
    wh = Warehouse.isolated(spark)
    ingest.ingest_reviews(wh, jobs.raw_reviews(spark, sf0001), preview_rows=0)
    reviewer_sketches.store_summaries(wh)
    old = spark.table(wh.raw("reviews")).where("review_year = 2015 and review_id is not null").first()
    line = (f'{{"review_id":"{old["review_id"]}","user_id":"someone","business_id":"{old["business_id"]}","stars":1,"text":"x",'
            f'"date":"2019-03-01"}}')
    lines = spark.createDataFrame([(1, "f", line)], "line_id long, source_file string, line string").withColumn(
        "arrived_at", F.current_timestamp())
    plans = []
    summarised = reviewer_sketches.summarised
    monkeypatch.setattr(reviewer_sketches, "summarised", lambda rows: plans.append(rows) or summarised(rows))
    updated = reviewer_sketches.apply_delivery(wh, lines)
    assert {r["review_year"] for r in plans[0].select("review_year").distinct().collect()} <= {2015, 2019}
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    assert "review_year" in plan[plan.index("PartitionFilters"):].split("]")[0] and "2015" in plan
    merged = deliveries.merge_review_lines(jobs.staged(spark, sf0001)[1], lines).select(*REVIEW_FIELDS)
    assert rows_of(reviewer_sketches.audience(updated).toPandas()) == rows_of(reviewer_sketches.audience(summarised(merged)).toPandas())
