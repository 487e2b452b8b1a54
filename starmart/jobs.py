"""Runnable jobs over a folder of exported tables.

Every job takes ``(spark, data_dir)``; ``data_dir`` holds the bulk exports ``businesses.parquet``
and ``reviews.parquet`` and the delivered feeds ``review_lines.parquet`` and
``business_lines.parquet``. Jobs that maintain tables write them into an isolated warehouse
(fresh databases under ``spark.sql.warehouse.dir``) and return what they wrote, read back;
analytic jobs return lazy plans over the typed exports.
"""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import streaming
from starmart.operators.aggregates import distinct_customers as _distinct_customers
from starmart.operators.aggregates import review_metrics as _review_metrics
from starmart.operators.quality import (
    MART_GATE, STAGING_GATE, check_report, observed_report, observed_while_writing, quality_gate,
)
from starmart.plans import analytics, audience, checks, deliveries, history, ingest, marts, refresh, reviewer_sketches, staging
from starmart.schemas import REVIEW_FIELDS
from starmart.session import checkpoint_root
from starmart.sources import exports, landing, lines, sinks
from starmart.sources.catalog import Warehouse

log = logging.getLogger(__name__)


# -- inputs -----------------------------------------------------------------------------------

def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def raw_businesses(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The bulk business export of ``data_dir``: ``businesses.parquet``, or with ``fmt='json'``
    ``businesses.json`` (a JSON Lines file or folder)."""
    if fmt == "json":
        return exports.read_export(spark, f"{data_dir.rstrip('/')}/businesses.json",
                                   kind="businesses", fmt="json")
    return exports.read_export(spark, _path(data_dir, "businesses"))


def raw_reviews(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The bulk review export of ``data_dir``: ``reviews.parquet``, or with ``fmt='json'``
    ``reviews.json`` (a JSON Lines file or folder)."""
    if fmt == "json":
        return exports.read_export(spark, f"{data_dir.rstrip('/')}/reviews.json",
                                   kind="reviews", fmt="json")
    return exports.read_export(spark, _path(data_dir, "reviews"))


def review_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered review lines of ``data_dir``."""
    return lines.read_line_feed(spark, _path(data_dir, "review_lines"))


def business_line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered business lines of ``data_dir``."""
    return lines.read_line_feed(spark, _path(data_dir, "business_lines"))


def staged(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The typed staging relations (businesses, reviews), as lazy plans over the exports."""
    return (exports.typed_businesses(raw_businesses(spark, data_dir)),
            exports.typed_reviews(raw_reviews(spark, data_dir)))


def _dim(spark, data_dir, fill_missing=False):
    stg_b, stg_r = staged(spark, data_dir)
    return marts.dim_business(stg_b, stg_r, fill_missing=fill_missing)


def _top_rated(spark, data_dir):
    stg_b, stg_r = staged(spark, data_dir)
    return marts.top_rated_businesses(stg_b, stg_r)


# -- ingest and staging -----------------------------------------------------------------------

def ingest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the business export into the raw ORC table; returns the table."""
    wh = Warehouse.isolated(spark)
    return ingest.ingest_businesses(wh, raw_businesses(spark, data_dir)).table


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review export into the raw ORC table partitioned by review_year."""
    wh = Warehouse.isolated(spark)
    return ingest.ingest_reviews(wh, raw_reviews(spark, data_dir)).table


def _loaded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    wh = Warehouse.isolated(spark)
    ingest.ingest_businesses(wh, raw_businesses(spark, data_dir), preview_rows=0)
    ingest.ingest_reviews(wh, raw_reviews(spark, data_dir), preview_rows=0)
    staging.create_staging_views(wh)
    return wh


def stg_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging business view over a freshly loaded raw table."""
    wh = Warehouse.isolated(spark)
    ingest.ingest_businesses(wh, raw_businesses(spark, data_dir), preview_rows=0)
    return staging.create_business_view(wh)


def stg_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging review view over a freshly loaded raw table."""
    wh = Warehouse.isolated(spark)
    ingest.ingest_reviews(wh, raw_reviews(spark, data_dir), preview_rows=0)
    return staging.create_review_view(wh)


def stg_businesses_renamed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model form of the staging business view (original_ prefixes)."""
    wh = Warehouse.isolated(spark)
    ingest.ingest_businesses(wh, raw_businesses(spark, data_dir), preview_rows=0)
    return staging.create_renamed_business_view(wh)


def stg_reviews_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model form of the staging review view (nine columns, no review_year)."""
    wh = Warehouse.isolated(spark)
    ingest.ingest_reviews(wh, raw_reviews(spark, data_dir), preview_rows=0)
    return staging.create_review_model_view(wh)


def staging_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Existence and row counts of both staging views after staging."""
    return staging.staging_audit(_loaded_warehouse(spark, data_dir))


def preview_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rows of the raw business table for a manual look (a limit is the point here)."""
    wh = Warehouse.isolated(spark)
    table = ingest.ingest_businesses(wh, raw_businesses(spark, data_dir), preview_rows=0).table
    return table.select(*ingest.PREVIEW_BUSINESS_COLUMNS).limit(5)


def reviews_of_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Reviews of one review_year, read from that year's partition alone."""
    wh = Warehouse.isolated(spark)
    table = ingest.ingest_reviews(wh, raw_reviews(spark, data_dir), preview_rows=0).table
    return table.where(F.col("review_year") == F.lit(year))


# -- marts ------------------------------------------------------------------------------------

def dim_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the business dimension (NULL metrics when unreviewed) and return it."""
    wh = Warehouse.isolated(spark)
    return wh.write_table(_dim(spark, data_dir), wh.transform("dim_business"))


def dim_business_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zero-filled business dimension and return it."""
    wh = Warehouse.isolated(spark)
    return wh.write_table(_dim(spark, data_dir, fill_missing=True), wh.transform("dim_business"))


def fact_reviews(spark: SparkSession, data_dir: str, files: int = ingest.FACT_FILES) -> DataFrame:
    """Write every staged review to the fact table over ``files`` files; return the table."""
    wh = Warehouse.isolated(spark)
    _, stg_r = staged(spark, data_dir)
    written = ingest.write_fact_table(wh, marts.fact_reviews(stg_r), files=files)
    log.info("fact_reviews: %d rows written over %d files", written.rows_written, files)
    return written.table


def fact_reviews_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review fact with year and month columns as the stored fact table."""
    wh = Warehouse.isolated(spark)
    _, stg_r = staged(spark, data_dir)
    return wh.write_table(marts.fact_reviews_calendar(stg_r), wh.transform("fact_reviews"))


def top_rated_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ranking, in order, to the analytics database and return it in order."""
    wh = Warehouse.isolated(spark)
    wh.ensure_database(wh.analytics_db)
    table = wh.write_table(_top_rated(spark, data_dir), wh.analytics("top_rated_businesses"))
    return table.orderBy(*marts.top_rated_order())


def top_rated_businesses_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking as a lazy plan over the exports, without writing it."""
    return _top_rated(spark, data_dir)


def business_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the per-business review figures, build the dimension and the ranking from them, and return them."""
    wh = Warehouse.isolated(spark)
    stg_b, stg_r = staged(spark, data_dir)
    stats = wh.write_table(marts.business_review_stats(stg_r), wh.transform("business_review_stats"))
    wh.write_table(marts.dim_business(stg_b, stats=stats), wh.transform("dim_business"))
    wh.write_table(marts.top_rated_businesses(stg_b, stats=stats), wh.analytics("top_rated_businesses"))
    return stats


def rating_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked businesses and their reviews per rating tier, to watch the tier mix."""
    return marts.rating_tier_counts(_top_rated(spark, data_dir))


def rating_tier_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked businesses per (state, rating tier), states as stored."""
    return marts.rating_tier_by_state(_top_rated(spark, data_dir))


def review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and unrounded mean stars per business id, orphans and NULL ids included."""
    _, stg_r = staged(spark, data_dir)
    return _review_metrics(stg_r)


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct reviewers and unrounded mean stars per reviewed business id."""
    _, stg_r = staged(spark, data_dir)
    return _distinct_customers(stg_r)


# -- analytics --------------------------------------------------------------------------------

def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review year: reviews, distinct businesses and mean stars (the year partitions' view)."""
    return analytics.reviews_per_year(staged(spark, data_dir)[1])


def monthly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews and mean stars per calendar month of the review date."""
    return analytics.monthly_review_volume(marts.fact_reviews_calendar(staged(spark, data_dir)[1]))


def business_monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's review count and mean stars per calendar month."""
    return analytics.business_monthly_ratings(
        marts.fact_reviews_calendar(staged(spark, data_dir)[1]))


def city_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses, reviewed businesses, reviews and mean rating per (state, city) of the
    dimension."""
    return analytics.city_rating_summary(_dim(spark, data_dir))


def open_vs_closed_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open against closed businesses: count, reviews and mean rating."""
    return analytics.open_vs_closed_ratings(_dim(spark, data_dir))


def stars_vs_computed_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied star rating beside the rating computed from the loaded reviews."""
    return analytics.stars_vs_computed_rating(_dim(spark, data_dir))


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied review count beside the number of reviews actually loaded."""
    return analytics.review_count_reconciliation(_dim(spark, data_dir, fill_missing=True))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews naming a business that does not exist, the rows the dimension drops."""
    stg_b, stg_r = staged(spark, data_dir)
    return analytics.orphan_reviews(stg_r, stg_b)


def unreviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids no review names, with their business row counts."""
    stg_b, stg_r = staged(spark, data_dir)
    return analytics.unreviewed_businesses(stg_b, stg_r)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, businesses, mean stars, first and last review."""
    return analytics.user_activity(staged(spark, data_dir)[1])


def business_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Useful, funny and cool vote totals per business id."""
    return analytics.business_vote_totals(staged(spark, data_dir)[1])


def star_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per star value, the profile behind the star checks."""
    return analytics.star_value_counts(staged(spark, data_dir)[1])


def approx_unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and an HLL estimate of distinct reviewers per business id, in one shuffle."""
    return analytics.approx_unique_customers(staged(spark, data_dir)[1])


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows and an HLL estimate of distinct reviewers per review year."""
    return analytics.approx_distinct_reviewers(staged(spark, data_dir)[1])


def city_category_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-rated businesses of each city and category."""
    stg_b, stg_r = staged(spark, data_dir)
    return audience.city_category_leaders(stg_b, marts.business_review_stats(stg_r))


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's new reviewers, and how many of them write in every later year."""
    return audience.reviewer_retention(staged(spark, data_dir)[1])


def review_word_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the reviews that use it and how they rate."""
    return audience.review_word_ratings(staged(spark, data_dir)[1])


def rating_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business, the moment its ratings changed most."""
    return audience.rating_turning_points(staged(spark, data_dir)[1])


def review_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of review data defects: missing and repeated ids, bad stars, orphans, dates,
    votes."""
    stg_b, stg_r = staged(spark, data_dir)
    return analytics.review_quality_profile(stg_r, stg_b)


def review_date_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk review rows whose date text is no accepted form (the unknown-year partition)."""
    return exports.unparsed_review_dates(raw_reviews(spark, data_dir))


def review_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct typed review row."""
    return analytics.exact_dedup(staged(spark, data_dir)[1])


def business_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct typed business row."""
    return analytics.exact_dedup(staged(spark, data_dir)[0])


# -- checks -----------------------------------------------------------------------------------

def review_id_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged review rows without a review id (failing rows of the not-null test)."""
    return checks.review_id_null_violations(staged(spark, data_dir)[1])


def duplicate_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids on more than one fact row, with their row counts."""
    return checks.duplicate_review_ids(marts.fact_reviews(staged(spark, data_dir)[1]))


def duplicate_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids on more than one dimension row, with their row counts."""
    return checks.duplicate_business_ids(_dim(spark, data_dir))


def review_stars_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star values outside 1, 2, 3, 4, 5 in the fact, with their row counts."""
    return checks.review_stars_accepted_values(marts.fact_reviews(staged(spark, data_dir)[1]))


def review_stars_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star values outside 1 to 5 in the fact, with their row counts."""
    return checks.review_stars_range_violations(marts.fact_reviews(staged(spark, data_dir)[1]))


def avg_rating_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension average ratings outside 0 to 5, with their row counts."""
    return checks.avg_rating_range_violations(_dim(spark, data_dir))


def mart_unique_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count against distinct key count for both marts, PASS or FAIL."""
    stg_b, stg_r = staged(spark, data_dir)
    return checks.mart_unique_checks(marts.dim_business(stg_b, stg_r), marts.fact_reviews(stg_r))


def null_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL keys of the staging views and marts, each passing only at zero."""
    stg_b, stg_r = staged(spark, data_dir)
    return checks.null_key_counts(stg_b, stg_r, marts.dim_business(stg_b, stg_r),
                                  marts.fact_reviews(stg_r))


def model_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight declared data tests over staging, dimension and fact, with failure counts."""
    stg_b, stg_r = staged(spark, data_dir)
    return checks.model_test_suite(stg_b, stg_r, marts.dim_business(stg_b, stg_r),
                                   marts.fact_reviews(stg_r))


def transform_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staging, write both marts, then gate the written marts (raising on failure)."""
    wh = Warehouse.isolated(spark)
    stg_b, stg_r = staged(spark, data_dir)
    quality_gate(check_report({"stg_businesses": stg_b, "stg_reviews": stg_r}, STAGING_GATE),
                 "staging gate")
    dim, seen = observed_while_writing(marts.dim_business(stg_b, stg_r), "dim_business", MART_GATE)
    wh.write_table(dim, wh.transform("dim_business"))
    fact = ingest.write_fact_table(wh, marts.fact_reviews(stg_r))
    report = observed_report(spark, {"dim_business": seen, "fact_reviews": fact.seen}, MART_GATE)
    quality_gate(report, "transform quality gate")
    return report


# -- full refresh and audits ------------------------------------------------------------------

def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One full refresh of every layer; returns the mart gate report."""
    wh = Warehouse.isolated(spark)
    result = refresh.warehouse_refresh(wh, raw_businesses(spark, data_dir),
                                       raw_reviews(spark, data_dir))
    return result.gate


def warehouse_layer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a full refresh: existence and row count of every raw, staging and mart relation."""
    wh = Warehouse.isolated(spark)
    refresh.warehouse_refresh(wh, raw_businesses(spark, data_dir), raw_reviews(spark, data_dir))
    return refresh.layer_audit(wh)


def mart_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three marts to Parquet folders; returns the ranking folder read back."""
    wh = Warehouse.isolated(spark)
    stg_b, stg_r = staged(spark, data_dir)
    out = wh.path("exports")
    sinks.export_parquet(marts.dim_business(stg_b, stg_r), f"{out}/dim_business")
    sinks.export_parquet(marts.fact_reviews(stg_r), f"{out}/fact_reviews")
    sinks.export_parquet(marts.top_rated_businesses(stg_b, stg_r), f"{out}/top_rated_businesses")
    return spark.read.parquet(f"{out}/top_rated_businesses")


# -- delivered line feeds ---------------------------------------------------------------------

def parse_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered review lines as typed review rows, unreadable lines as NULL rows."""
    return lines.parse_review_lines(review_line_feed(spark, data_dir))


def parse_business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered business lines as typed business rows, unreadable lines as NULL rows."""
    return lines.parse_business_lines(business_line_feed(spark, data_dir))


def corrupt_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable review lines into a table and return it."""
    wh = Warehouse.isolated(spark)
    return wh.write_table(lines.corrupt_lines(review_line_feed(spark, data_dir)),
                          wh.raw("quarantine_review_lines"))


def corrupt_business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unreadable business lines into a table and return it."""
    wh = Warehouse.isolated(spark)
    return wh.write_table(lines.corrupt_lines(business_line_feed(spark, data_dir)),
                          wh.raw("quarantine_business_lines"))


def delivery_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day of the review feed: lines, late lines, mean and largest delay in hours."""
    return analytics.delivery_latency_profile(review_line_feed(spark, data_dir))


def delivery_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file of both feeds: lines, unreadable lines, arrival span."""
    return lines.delivery_file_summary(review_line_feed(spark, data_dir),
                                       business_line_feed(spark, data_dir))


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw review table, merge the delivered review lines into it in place."""
    wh = Warehouse.isolated(spark)
    ingest.ingest_reviews(wh, raw_reviews(spark, data_dir), preview_rows=0)
    return deliveries.apply_review_delivery(wh, review_line_feed(spark, data_dir))


def business_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw business table, merge the delivered business lines into it in place."""
    wh = Warehouse.isolated(spark)
    ingest.ingest_businesses(wh, raw_businesses(spark, data_dir), preview_rows=0)
    return deliveries.apply_business_delivery(wh, business_line_feed(spark, data_dir))


def business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each business from the export through all delivered lines, with its time of validity."""
    wh = Warehouse.isolated(spark)
    history.start_history(wh, staged(spark, data_dir)[0])
    return history.apply_history_delivery(wh, business_line_feed(spark, data_dir))


def audience_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business, by year and to date, kept current through a delivery."""
    wh = Warehouse.isolated(spark)
    ingest.ingest_reviews(wh, raw_reviews(spark, data_dir), preview_rows=0)
    reviewer_sketches.store_summaries(wh)
    return reviewer_sketches.audience(reviewer_sketches.apply_delivery(wh, review_line_feed(spark, data_dir)))


def review_year_partition_refresh(spark: SparkSession, data_dir: str,
                                  years=(2024,)) -> DataFrame:
    """Load the raw review table, then rebuild only the partitions of ``years`` from the feed."""
    wh = Warehouse.isolated(spark)
    ingest.ingest_reviews(wh, raw_reviews(spark, data_dir), preview_rows=0)
    return deliveries.refresh_review_years(wh, review_line_feed(spark, data_dir), years)


def refresh_marts_after_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both feeds into the raw tables, then rebuild the marts; returns the ranking."""
    wh = Warehouse.isolated(spark)
    ingest.ingest_businesses(wh, raw_businesses(spark, data_dir), preview_rows=0)
    ingest.ingest_reviews(wh, raw_reviews(spark, data_dir), preview_rows=0)
    deliveries.apply_business_delivery(wh, business_line_feed(spark, data_dir))
    deliveries.apply_review_delivery(wh, review_line_feed(spark, data_dir))
    staging.create_staging_views(wh)
    built = refresh.build_marts(wh)
    return built.top_rated_businesses.orderBy(*marts.top_rated_order())


def ranking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What both delivered feeds do to the ranking, without storing anything."""
    stg_b, stg_r = staged(spark, data_dir)
    merged_b = deliveries.merge_business_lines(stg_b, business_line_feed(spark, data_dir))
    merged_r = deliveries.merge_review_lines(stg_r, review_line_feed(spark, data_dir))
    return audience.ranking_changes(marts.top_rated_businesses(stg_b, stg_r), marts.top_rated_businesses(merged_b, merged_r))


def rebuild_marts(spark: SparkSession, warehouse: str, feeds: str | None = None,
                  fact_files: int = ingest.FACT_FILES) -> DataFrame:
    """Rebuild the marts of the warehouse at ``warehouse`` from its raw tables; returns the gate report.

    With ``feeds`` the delivered lines of that folder are merged into the raw tables first.
    """
    wh = Warehouse(spark, warehouse)
    wh.reattach()
    if feeds:
        deliveries.apply_business_delivery(wh, business_line_feed(spark, feeds))
        deliveries.apply_review_delivery(wh, review_line_feed(spark, feeds))
    staging.create_staging_views(wh)
    return refresh.build_marts(wh, fact_files=fact_files).gate


def layered_warehouse_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest, staging, delivery, marts and checks as separate jobs on one stored warehouse; returns the dimension.

    After each job the catalog forgets the warehouse, as when its application ends, so the next one finds
    it by its ``root`` alone. ``python -m starmart layer JOB`` runs one of them as an application.
    """
    names = Warehouse.isolated(spark, root)

    def opened() -> Warehouse:
        names.detach()
        return dataclasses.replace(names, written={})

    refresh.ingest_job(opened(), raw_businesses(spark, data_dir), raw_reviews(spark, data_dir))
    refresh.staging_job(opened())
    refresh.delivery_job(opened(), business_line_feed(spark, data_dir), review_line_feed(spark, data_dir))
    refresh.marts_job(opened())
    gate, tests = refresh.check_job(opened())
    for row in gate.collect() + tests.collect():
        log.info("%s", row)
    return spark.table(names.transform("dim_business"))


# -- streaming ----------------------------------------------------------------------------------
# With a ``root`` a stopped stream job goes on where it was: its output, its input and, by the root's name, its
# checkpoint are found again. Without one each run starts anew.

def _stream_dirs(spark: SparkSession, wh: Warehouse, name: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of one streaming job run."""
    run = wh.root.rstrip("/").rsplit("/", 1)[-1]
    return wh.path("streams", name), f"{checkpoint_root(spark).rstrip('/')}/{run}/{name}"


def _replayed_line_stream(spark: SparkSession, wh: Warehouse, data_dir: str,
                          batches: int) -> DataFrame:
    """The stored review feed replayed in line_id order over ``batches`` micro-batches.

    A batch has as many files as its share of the feed's input splits, so its tasks grow with the
    feed.
    """
    folder = wh.path("landing", "reviews")
    feed = review_line_feed(spark, data_dir)
    per_batch = -(-feed.rdd.getNumPartitions() // batches)
    if not wh.stored("landing", "reviews"):
        landing.replay_feed(spark, feed, folder, batches * per_batch)
    return streaming.read_line_stream(spark, folder, max_files_per_trigger=per_batch)


def stream_review_lines_ingest(spark: SparkSession, data_dir: str,
                               batches: int = 4,
                               root: str | None = None) -> DataFrame:
    """Stream delivered review lines, in line_id order, into a review_year-partitioned table."""
    wh = Warehouse.isolated(spark, root)
    out, checkpoint = _stream_dirs(spark, wh, "review_lines_ingest")
    stream = _replayed_line_stream(spark, wh, data_dir, batches)
    streams = streaming.start_review_ingest(stream, f"{out}/reviews", f"{out}/quarantine",
                                            checkpoint)
    streams.await_all()
    return spark.read.schema(streaming.INGESTED_REVIEW_SCHEMA).parquet(f"{out}/reviews")


def stream_review_upsert(spark: SparkSession, data_dir: str, batches: int = 4,
                         root: str | None = None) -> DataFrame:
    """Stream delivered review lines in line_id order, merging each micro-batch by review_id.

    The batches' winners are merged into the stored review table when the feed ends.
    """
    wh = Warehouse.isolated(spark, root)
    base = ingest.ingest_reviews(wh, raw_reviews(spark, data_dir), preview_rows=0).table
    out, checkpoint = _stream_dirs(spark, wh, "review_upsert")
    snapshots = streaming.SnapshotTable(spark, f"{out}/winners")
    stream = _replayed_line_stream(spark, wh, data_dir, batches)
    streaming.start_review_upsert(spark, stream, snapshots, checkpoint,
                                  f"{out}/quarantine").awaitTermination()
    return wh.write_table(streaming.upserted_reviews(snapshots, base), wh.raw("reviews"), fmt="orc",
                            partition_by=("review_year",)).select(*REVIEW_FIELDS)


def stream_business_review_metrics(spark: SparkSession, data_dir: str,
                                   batches: int = 4,
                                   root: str | None = None) -> DataFrame:
    """Running review counts and mean stars per business from the review line stream.

    The stored feed is replayed over ``batches`` micro-batches, so the
    running totals are carried in the state store from batch to batch.
    """
    wh = Warehouse.isolated(spark, root)
    out, checkpoint = _stream_dirs(spark, wh, "business_review_metrics")
    snapshots = streaming.SnapshotTable(spark, out)
    stream = _replayed_line_stream(spark, wh, data_dir, batches)
    streaming.start_business_metrics(spark, stream, snapshots, checkpoint).awaitTermination()
    return streaming.business_metrics(spark, snapshots)


def stream_daily_review_counts(spark: SparkSession, data_dir: str, batches: int = 4,
                               root: str | None = None) -> DataFrame:
    """Reviews per review day from the line stream, without lines over three days late.

    After the stored feed a line without content is delivered, which arrives late enough to mark all days
    as closed; the stream resumes from its checkpoint for it.
    """
    wh = Warehouse.isolated(spark, root)
    out, checkpoint = _stream_dirs(spark, wh, "daily_review_counts")
    stream = _replayed_line_stream(spark, wh, data_dir, batches)
    streaming.start_daily_review_counts(stream, out, checkpoint).awaitTermination()
    landing.close_feed(review_line_feed(spark, data_dir), wh.path("landing", "reviews"))
    streaming.start_daily_review_counts(stream, out, checkpoint).awaitTermination()
    return streaming.daily_review_counts(spark, out)
