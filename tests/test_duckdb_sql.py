"""Every job with a DuckDB statement of its result returns the same rows on the samples."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import analytics, audience, checks, deliveries, history, marts, staging
from starmart.sources import lines
from tests.compare import assert_same_rows, duck_for

CASES = [
    (jobs.reviews_per_year, analytics.REVIEWS_PER_YEAR_SQL),
    (jobs.monthly_review_volume, analytics.MONTHLY_REVIEW_VOLUME_SQL),
    (jobs.business_monthly_ratings, analytics.BUSINESS_MONTHLY_RATINGS_SQL),
    (jobs.rating_tier_by_state, marts.RATING_TIER_BY_STATE_SQL),
    (jobs.city_rating_summary, analytics.CITY_RATING_SUMMARY_SQL),
    (jobs.stars_vs_computed_rating, analytics.STARS_VS_COMPUTED_RATING_SQL),
    (jobs.review_count_reconciliation, analytics.REVIEW_COUNT_RECONCILIATION_SQL),
    (jobs.orphan_reviews, analytics.ORPHAN_REVIEWS_SQL),
    (jobs.unreviewed_businesses, analytics.UNREVIEWED_BUSINESSES_SQL),
    (jobs.user_activity, analytics.USER_ACTIVITY_SQL),
    (jobs.business_vote_totals, analytics.BUSINESS_VOTE_TOTALS_SQL),
    (jobs.open_vs_closed_ratings, analytics.OPEN_VS_CLOSED_RATINGS_SQL),
    (jobs.ingest_businesses, staging.STG_BUSINESSES_SQL),
    (jobs.ingest_reviews, staging.STG_REVIEWS_SQL),
    (jobs.review_date_parse_failures, analytics.REVIEW_DATE_PARSE_FAILURES_SQL),
    (jobs.dim_business, marts.DIM_BUSINESS_SQL),
    (jobs.dim_business_zero_filled, marts.DIM_BUSINESS_ZERO_FILLED_SQL),
    (jobs.fact_reviews, marts.FACT_REVIEWS_SQL),
    (jobs.fact_reviews_calendar, marts.FACT_REVIEWS_CALENDAR_SQL),
    (jobs.top_rated_businesses, marts.TOP_RATED_BUSINESSES_SQL),
    (jobs.review_metrics, analytics.REVIEW_METRICS_SQL),
    (jobs.distinct_customers, analytics.DISTINCT_CUSTOMERS_SQL),
    (jobs.rating_tier_counts, marts.RATING_TIER_COUNTS_SQL),
    (jobs.mart_parquet_export, marts.TOP_RATED_BUSINESSES_SQL),
    (jobs.transform_quality_gate, checks.TRANSFORM_QUALITY_GATE_SQL),
    (jobs.model_test_suite, checks.MODEL_TEST_SUITE_SQL),
    (jobs.mart_unique_checks, checks.MART_UNIQUE_CHECKS_SQL),
    (jobs.null_key_counts, checks.NULL_KEY_COUNTS_SQL),
    (jobs.review_id_null_violations, checks.REVIEW_ID_NULL_VIOLATIONS_SQL),
    (jobs.duplicate_review_ids, checks.DUPLICATE_REVIEW_IDS_SQL),
    (jobs.duplicate_business_ids, checks.DUPLICATE_BUSINESS_IDS_SQL),
    (jobs.review_stars_accepted_values, checks.REVIEW_STARS_ACCEPTED_VALUES_SQL),
    (jobs.review_stars_range_violations, checks.REVIEW_STARS_RANGE_VIOLATIONS_SQL),
    (jobs.avg_rating_range_violations, checks.AVG_RATING_RANGE_VIOLATIONS_SQL),
    (jobs.warehouse_refresh, checks.TRANSFORM_QUALITY_GATE_SQL),
    (jobs.review_quality_profile, analytics.REVIEW_QUALITY_PROFILE_SQL),
    (jobs.stg_businesses, staging.STG_BUSINESSES_SQL),
    (jobs.stg_reviews, staging.STG_REVIEWS_SQL),
    (jobs.review_exact_dedup, analytics.REVIEW_EXACT_DEDUP_SQL),
    (jobs.business_exact_dedup, analytics.BUSINESS_EXACT_DEDUP_SQL),
    (jobs.star_value_counts, analytics.STAR_VALUE_COUNTS_SQL),
    (jobs.stg_businesses_renamed, staging.STG_BUSINESSES_RENAMED_SQL),
    (jobs.parse_review_lines, lines.PARSE_REVIEW_LINES_SQL),
    (jobs.parse_business_lines, lines.PARSE_BUSINESS_LINES_SQL),
    (jobs.corrupt_review_lines, lines.CORRUPT_REVIEW_LINES_SQL),
    (jobs.corrupt_business_lines, lines.CORRUPT_BUSINESS_LINES_SQL),
    (jobs.delivery_file_summary, lines.DELIVERY_FILE_SUMMARY_SQL),
    (jobs.stream_review_lines_ingest, lines.STREAM_REVIEW_LINES_INGEST_SQL),
    (jobs.stream_business_review_metrics, lines.STREAM_BUSINESS_REVIEW_METRICS_SQL),
    (jobs.review_upsert, deliveries.REVIEW_UPSERT_SQL),
    (jobs.stream_review_upsert, deliveries.REVIEW_UPSERT_SQL),
    (jobs.business_upsert, deliveries.BUSINESS_UPSERT_SQL),
    (jobs.review_year_partition_refresh, deliveries.REVIEW_YEAR_PARTITION_REFRESH_SQL),
    (jobs.reviews_of_year, deliveries.REVIEWS_OF_YEAR_SQL),
    (jobs.refresh_marts_after_delivery, deliveries.REFRESH_MARTS_AFTER_DELIVERY_SQL),
    (jobs.delivery_latency_profile, analytics.DELIVERY_LATENCY_PROFILE_SQL),
    (jobs.stg_reviews_model, staging.STG_REVIEWS_MODEL_SQL),
    (jobs.layered_warehouse_run, deliveries.LAYERED_DIM_BUSINESS_SQL),
    (jobs.business_review_stats, marts.BUSINESS_REVIEW_STATS_SQL),
    (jobs.rating_turning_points, audience.RATING_TURNING_POINTS_SQL),
    (jobs.ranking_changes, deliveries.RANKING_CHANGES_SQL),
    (jobs.business_history, history.BUSINESS_HISTORY_SQL),
    (jobs.reviewer_retention, audience.REVIEWER_RETENTION_SQL),
    (jobs.review_word_ratings, audience.REVIEW_WORD_RATINGS_SQL),
]


def test_city_leaders_match_duckdb_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        expected = duck_for(folder).execute(audience.CITY_CATEGORY_LEADERS_SQL).fetchdf()
        # Which of a business's names is shown is open.
        assert_same_rows(jobs.city_category_leaders(spark, folder).drop("name"), expected)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_duckdb_sql(spark, folder_name, job, sql, request):
    folder = request.getfixturevalue("sf001" if folder_name == "sf0.01" else "odd")
    expected = duck_for(folder).execute(sql).fetchdf()
    assert_same_rows(job(spark, folder), expected)
