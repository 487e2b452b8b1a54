"""Physical plans: pruning and pushdown reach the scans, reviews are scanned once, no Python."""

from __future__ import annotations

import re

import pytest

from starmart import jobs
from starmart.plans import analytics, deliveries


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


LAZY_JOBS = [jobs.reviews_per_year, jobs.monthly_review_volume, jobs.city_rating_summary,
             jobs.orphan_reviews, jobs.unreviewed_businesses, jobs.user_activity,
             jobs.business_vote_totals, jobs.review_metrics, jobs.distinct_customers,
             jobs.top_rated_businesses_plan, jobs.review_quality_profile, jobs.model_test_suite,
             jobs.parse_review_lines, jobs.delivery_file_summary, jobs.approx_unique_customers]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_no_python_evaluation(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("job", [jobs.review_metrics, jobs.distinct_customers,
                                 jobs.top_rated_businesses_plan, jobs.reviews_per_year,
                                 jobs.user_activity])
def test_review_aggregates_never_read_text(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for scan in scans_of(plan, "reviews"):
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        assert "text" not in schema.split(",")[0] and ",text:" not in schema and "text:" not in schema


def test_ranking_scans_reviews_once(spark, sf001):
    plan = plan_text(jobs.top_rated_businesses_plan(spark, sf001))
    assert len(scans_of(plan, "reviews")) == 1


def test_orphans_push_the_null_filter_to_the_scan(spark, sf001):
    plan = plan_text(jobs.orphan_reviews(spark, sf001))
    [scan] = scans_of(plan, "reviews")
    assert "IsNotNull(business_id)" in scan


def test_year_read_prunes_partitions(spark, sf001):
    df = jobs.reviews_of_year(spark, sf001, year=2023)
    plan = plan_text(df)
    assert re.search(r"PartitionFilters: \[[^\]]*review_year", plan)
    assert "review_year=2023" in plan or "(review_year#" in plan
    assert {r.review_year for r in df.select("review_year").distinct().collect()} == {2023}


def _partial_before_shuffle(plan: str, partial: str) -> bool:
    """True when a partial aggregate sits below (is computed before) a hash shuffle."""
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    partials = [i for i, line in enumerate(lines) if partial in line]
    return any(p > e for e in exchanges for p in partials)


def test_hot_keys_are_combined_before_the_shuffle(spark, sf001):
    stg_r = jobs.staged(spark, sf001)[1]
    latest = deliveries.latest_review_lines(jobs.review_line_feed(spark, sf001))
    assert _partial_before_shuffle(plan_text(latest), "partial_max")
    assert _partial_before_shuffle(plan_text(jobs.review_metrics(spark, sf001)), "partial_count")
    dedup = plan_text(analytics.exact_dedup(stg_r))
    assert "HashAggregate" in dedup and dedup.count("HashAggregate") >= 2
