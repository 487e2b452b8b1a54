"""Analytic summaries over the staged relations and the marts.

Each function is a lazy plan: grouped aggregates with a map-side partial step, and anti joins
against distinct key sets (themselves partially aggregated before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.timestamps import utc_day
from starmart.operators.aggregates import approx_distinct_customers, value_counts
from starmart.plans.marts import MARTS_CTES_SQL
from starmart.plans.staging import STAGING_CTES_SQL
from starmart.sources.lines import PARSED_REVIEW_LINES_CTE_SQL, review_line_records


def _count():
    return F.count(F.lit(1))


def reviews_per_year(stg_reviews: DataFrame) -> DataFrame:
    """Per review year (NULL year as its own row): reviews, distinct businesses, mean stars."""
    return stg_reviews.groupBy("review_year").agg(
        _count().alias("n_reviews"),
        F.count_distinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("avg_stars"))


def monthly_review_volume(fact_calendar: DataFrame) -> DataFrame:
    """Reviews and mean stars per (year, month) of the review date; NULL dates form one row."""
    return fact_calendar.groupBy("review_year", "review_month").agg(
        _count().alias("n_reviews"), F.avg("stars").alias("avg_stars"))


def business_monthly_ratings(fact_calendar: DataFrame) -> DataFrame:
    """Per business and calendar month: reviews and mean stars (dated, keyed reviews only)."""
    return (fact_calendar
            .where(F.col("business_id").isNotNull() & F.col("review_date").isNotNull())
            .groupBy("business_id", "review_year", "review_month")
            .agg(_count().alias("n_reviews"), F.avg("stars").alias("avg_stars")))


def city_rating_summary(dim: DataFrame) -> DataFrame:
    """Per exact (state, city): businesses, reviewed businesses, reviews and mean rating."""
    return dim.groupBy("state", "city").agg(
        _count().alias("n_businesses"),
        F.count("total_reviews").alias("n_reviewed"),
        F.coalesce(F.sum("total_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
        F.avg("avg_rating").alias("mean_avg_rating"))


def open_vs_closed_ratings(dim: DataFrame) -> DataFrame:
    """Per is_open value (NULL its own row): businesses, reviews and mean rating."""
    return dim.groupBy("is_open").agg(
        _count().alias("n_businesses"),
        F.coalesce(F.sum("total_reviews"), F.lit(0)).cast("bigint").alias("n_reviews"),
        F.avg("avg_rating").alias("mean_avg_rating"))


def stars_vs_computed_rating(dim: DataFrame) -> DataFrame:
    """Supplied rating beside the rating computed from reviews, for businesses having both."""
    return (dim.where(F.col("original_stars").isNotNull() & F.col("avg_rating").isNotNull())
            .select("business_id", "original_stars", "avg_rating", "total_reviews",
                    (F.col("avg_rating") - F.col("original_stars").cast("double"))
                    .alias("rating_gap")))


def review_count_reconciliation(dim_zero_filled: DataFrame) -> DataFrame:
    """Supplied review count beside the loaded review count, and their difference."""
    return dim_zero_filled.select(
        "business_id", "original_review_count", "total_reviews",
        (F.col("total_reviews") - F.col("original_review_count").cast("bigint"))
        .alias("count_gap"))


def _business_keys(stg_businesses: DataFrame) -> DataFrame:
    """Business ids as they come: an aggregate here would keep AQE from splitting a hot business."""
    return stg_businesses.select("business_id").where(F.col("business_id").isNotNull())


def orphan_reviews(stg_reviews: DataFrame, stg_businesses: DataFrame) -> DataFrame:
    """Reviews whose non-NULL business_id matches no business (exact text), repeats kept."""
    return (stg_reviews.where(F.col("business_id").isNotNull())
            .join(_business_keys(stg_businesses), on="business_id", how="left_anti")
            .select("review_id", "business_id", "review_date"))


def unreviewed_businesses(stg_businesses: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Business ids that no review names, with the number of business rows carrying each."""
    reviewed = (stg_reviews.select("business_id").where(F.col("business_id").isNotNull())
                .distinct())
    return (stg_businesses.groupBy("business_id").agg(_count().alias("n_rows"))
            .join(reviewed, on="business_id", how="left_anti"))


def user_activity(stg_reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct businesses, mean stars, first and last review date."""
    return (stg_reviews.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(_count().alias("n_reviews"),
                 F.count_distinct("business_id").alias("n_businesses"),
                 F.avg("stars").alias("avg_stars"),
                 F.min("review_date").alias("first_review"),
                 F.max("review_date").alias("last_review")))


def business_vote_totals(stg_reviews: DataFrame) -> DataFrame:
    """Per business id: totals of useful, funny and cool votes (NULL votes skipped)."""
    return (stg_reviews.where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(*[F.sum(F.col(c).cast("bigint")).alias(c) for c in ("useful", "funny", "cool")]))


def star_value_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per star value; NULL stars form one row."""
    return value_counts(reviews, "stars", name="n_reviews")


def approx_unique_customers(stg_reviews: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Per business id: exact review rows and an estimate of distinct reviewers."""
    return approx_distinct_customers(stg_reviews, "business_id", "user_id", lg_buckets)


def approx_distinct_reviewers(stg_reviews: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Per review year (NULL its own row): exact rows and an estimate of distinct reviewers."""
    return stg_reviews.groupBy("review_year").agg(
        _count().alias("n_reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_buckets)).cast("double").alias("approx_users"))


def review_quality_profile(stg_reviews: DataFrame, stg_businesses: DataFrame) -> DataFrame:
    """One row profiling review defects: missing and repeated ids, bad ratings, orphans, dates.

    Rows are flagged, folded per review_id with partial aggregation, then folded into one row.
    Repeated ids are the non-NULL review_id groups holding more than one row. For orphans, reviews are
    counted per business first, so no review row enters the join with the businesses.
    """
    orphans = (stg_reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(_count().alias("n"))
               .join(_business_keys(stg_businesses), on="business_id", how="left_anti")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows")))
    flags = {
        "null_stars": F.col("stars").isNull(),
        "out_of_range_stars": F.col("stars").isNotNull() & ((F.col("stars") < 1) | (F.col("stars") > 5)),
        "null_business_id": F.col("business_id").isNull(),
        "null_review_date": F.col("review_date").isNull(),
        "null_votes": F.col("useful").isNull() | F.col("funny").isNull() | F.col("cool").isNull(),
    }
    per_id = stg_reviews.groupBy("review_id").agg(
        _count().alias("n"), *[F.count_if(cond).alias(name) for name, cond in flags.items()])
    profile = per_id.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("review_id").isNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("null_review_id"),
        F.count_if(F.col("review_id").isNotNull() & (F.col("n") > 1)).cast("bigint")
        .alias("repeated_review_ids"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in flags])
    # Both sides are a single row.
    columns = [*profile.columns[:6], "orphan_rows", *profile.columns[6:]]
    return profile.crossJoin(orphans).select(*columns)


def exact_dedup(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns (NULL equals NULL), nothing normalised.

    A hash aggregate on every column: copies are collapsed inside each partition before the
    shuffle, so even a row repeated millions of times moves once per partition.
    """
    return df.distinct()


# -- the same results in DuckDB SQL -------------------------------------------------------------

REVIEWS_PER_YEAR_SQL = STAGING_CTES_SQL + """
SELECT review_year, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS avg_stars
FROM stg_reviews GROUP BY review_year"""

MONTHLY_REVIEW_VOLUME_SQL = STAGING_CTES_SQL + """
SELECT review_year, CAST(month(review_date) AS INTEGER) AS review_month, count(*) AS n_reviews,
       avg(stars) AS avg_stars
FROM stg_reviews GROUP BY 1, 2"""

BUSINESS_MONTHLY_RATINGS_SQL = STAGING_CTES_SQL + """
SELECT business_id, review_year, CAST(month(review_date) AS INTEGER) AS review_month,
       count(*) AS n_reviews, avg(stars) AS avg_stars
FROM stg_reviews WHERE business_id IS NOT NULL AND review_date IS NOT NULL GROUP BY 1, 2, 3"""

CITY_RATING_SUMMARY_SQL = MARTS_CTES_SQL + """
SELECT state, city, count(*) AS n_businesses, count(total_reviews) AS n_reviewed,
       CAST(coalesce(sum(total_reviews), 0) AS BIGINT) AS n_reviews, avg(avg_rating) AS mean_avg_rating
FROM dim_business GROUP BY state, city"""

OPEN_VS_CLOSED_RATINGS_SQL = MARTS_CTES_SQL + """
SELECT is_open, count(*) AS n_businesses,
       CAST(coalesce(sum(total_reviews), 0) AS BIGINT) AS n_reviews, avg(avg_rating) AS mean_avg_rating
FROM dim_business GROUP BY is_open"""

STARS_VS_COMPUTED_RATING_SQL = MARTS_CTES_SQL + """
SELECT business_id, original_stars, avg_rating, total_reviews,
       avg_rating - CAST(original_stars AS DOUBLE) AS rating_gap
FROM dim_business WHERE original_stars IS NOT NULL AND avg_rating IS NOT NULL"""

REVIEW_COUNT_RECONCILIATION_SQL = MARTS_CTES_SQL + """
SELECT business_id, original_review_count, total_reviews,
       total_reviews - CAST(original_review_count AS BIGINT) AS count_gap
FROM dim_business_zero_filled"""

ORPHAN_REVIEWS_SQL = STAGING_CTES_SQL + """
SELECT review_id, business_id, review_date FROM stg_reviews r
WHERE business_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_businesses b WHERE b.business_id = r.business_id)"""

UNREVIEWED_BUSINESSES_SQL = STAGING_CTES_SQL + """
SELECT business_id, count(*) AS n_rows FROM stg_businesses b
WHERE NOT EXISTS (SELECT 1 FROM stg_reviews r WHERE r.business_id = b.business_id)
GROUP BY business_id"""

USER_ACTIVITY_SQL = STAGING_CTES_SQL + """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS avg_stars, min(review_date) AS first_review, max(review_date) AS last_review
FROM stg_reviews WHERE user_id IS NOT NULL GROUP BY user_id"""

BUSINESS_VOTE_TOTALS_SQL = STAGING_CTES_SQL + """
SELECT business_id, CAST(sum(useful) AS BIGINT) AS useful, CAST(sum(funny) AS BIGINT) AS funny,
       CAST(sum(cool) AS BIGINT) AS cool
FROM stg_reviews WHERE business_id IS NOT NULL GROUP BY business_id"""

REVIEW_METRICS_SQL = STAGING_CTES_SQL + """
SELECT business_id, count(*) AS total_reviews, avg(stars) AS avg_rating
FROM stg_reviews GROUP BY business_id"""

DISTINCT_CUSTOMERS_SQL = STAGING_CTES_SQL + """
SELECT business_id, count(DISTINCT user_id) AS unique_customers, avg(stars) AS actual_avg_rating
FROM stg_reviews WHERE business_id IS NOT NULL GROUP BY business_id"""

STAR_VALUE_COUNTS_SQL = STAGING_CTES_SQL + """
SELECT stars, count(*) AS n_reviews FROM stg_reviews GROUP BY stars"""

REVIEW_QUALITY_PROFILE_SQL = STAGING_CTES_SQL + """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE review_id IS NULL) AS null_review_id,
       (SELECT count(*) FROM (SELECT review_id FROM stg_reviews WHERE review_id IS NOT NULL
                              GROUP BY review_id HAVING count(*) > 1)) AS repeated_review_ids,
       count(*) FILTER (WHERE stars IS NULL) AS null_stars,
       count(*) FILTER (WHERE stars < 1 OR stars > 5) AS out_of_range_stars,
       count(*) FILTER (WHERE business_id IS NULL) AS null_business_id,
       count(*) FILTER (WHERE business_id IS NOT NULL AND NOT EXISTS
             (SELECT 1 FROM stg_businesses b WHERE b.business_id = r.business_id)) AS orphan_rows,
       count(*) FILTER (WHERE review_date IS NULL) AS null_review_date,
       count(*) FILTER (WHERE useful IS NULL OR funny IS NULL OR cool IS NULL) AS null_votes
FROM stg_reviews r"""

REVIEW_DATE_PARSE_FAILURES_SQL = STAGING_CTES_SQL + """
SELECT review_id, business_id, date FROM parsed_reviews WHERE review_date IS NULL"""

REVIEW_EXACT_DEDUP_SQL = STAGING_CTES_SQL + "SELECT DISTINCT * FROM stg_reviews"

BUSINESS_EXACT_DEDUP_SQL = STAGING_CTES_SQL + "SELECT DISTINCT * FROM stg_businesses"


# -- delivery latency ---------------------------------------------------------------------------

LATE_AFTER_HOURS = 72.0


def delivery_latency_profile(review_lines: DataFrame, late_after_hours: float = LATE_AFTER_HOURS
                             ) -> DataFrame:
    """Per UTC arrival day of the review feed: how long after its review date a line arrives.

    Counts readable lines with a parseable review date, those arriving more than
    ``late_after_hours`` after it, and the mean and largest delay in hours: the figures that size
    a streaming watermark.
    """
    records = review_line_records(review_lines).where(
        F.col("json_valid") & F.col("review_date").isNotNull())
    delay = (F.unix_micros("arrived_at") - F.unix_micros("review_date")) / F.lit(3_600_000_000.0)
    return (records.withColumn("arrival_day", utc_day(F.col("arrived_at")))
            .withColumn("delay_hours", delay)
            .groupBy("arrival_day")
            .agg(_count().alias("n_lines"),
                 F.count_if(F.col("delay_hours") > late_after_hours).alias("n_late"),
                 F.avg("delay_hours").alias("mean_delay_hours"),
                 F.max("delay_hours").alias("max_delay_hours")))


DELIVERY_LATENCY_PROFILE_SQL = PARSED_REVIEW_LINES_CTE_SQL + """,
delays AS (
    SELECT CAST(arrived_at AS DATE) AS arrival_day,
           (epoch_us(arrived_at) - epoch_us(review_date)) / 3600000000.0 AS delay_hours
    FROM typed_review_lines WHERE json_valid AND review_date IS NOT NULL
)
SELECT arrival_day, count(*) AS n_lines, count(*) FILTER (WHERE delay_hours > 72) AS n_late,
       avg(delay_hours) AS mean_delay_hours, max(delay_hours) AS max_delay_hours
FROM delays GROUP BY arrival_day"""
