"""The marts: business dimension, review fact and the top-rated ranking.

Review metrics are aggregated before any join (one row per business), so the join never sees a
business's reviews one by one and the business with the most reviews is combined map-side. No
join is forced to broadcast: both sides grow with the data, and AQE switches to a broadcast at
run time only when a side measures below the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.ratings import rating_category, round_half_up
from starmart.functions.timestamps import utc_month
from starmart.operators.aggregates import review_metrics
from starmart.plans.staging import STAGING_CTES_SQL
from starmart.schemas import DIM_BUSINESS_FIELDS, FACT_CALENDAR_FIELDS, REVIEW_FIELDS, TOP_RATED_FIELDS

TOP_RATED_MIN_REVIEWS = 10



def top_rated_order():
    """Ranking order; the key columns after business_id only fix the order of rows sharing an id."""
    return (F.col("avg_rating").desc(), F.col("total_reviews").desc(),
            F.col("business_id").asc(), F.col("name").asc_nulls_first(),
            F.col("city").asc_nulls_first(), F.col("state").asc_nulls_first())


def business_review_stats(stg_reviews: DataFrame) -> DataFrame:
    """Per non-NULL business_id: review rows, unrounded mean of non-NULL stars, distinct users.

    Both the dimension and the ranking are derived from these figures; a refresh computes them
    once (one pass over the reviews) and stores them.
    """
    return (stg_reviews.where(F.col("business_id").isNotNull())
            .groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("total_reviews"),
                 F.avg("stars").alias("actual_avg_rating"),
                 F.count_distinct("user_id").alias("unique_customers")))


def dim_business(stg_businesses: DataFrame, stg_reviews: DataFrame | None = None,
                 fill_missing: bool = False, stats: DataFrame | None = None) -> DataFrame:
    """One row per staged business row with its review count and rounded mean rating.

    ``total_reviews`` counts the reviews whose business_id equals the business's exactly
    (repeats and NULL stars included); ``avg_rating`` is the mean of their non-NULL stars rounded
    half up to two decimals. Unreviewed businesses get NULL metrics, or 0 and 0.0 with
    ``fill_missing`` (which also turns an all-NULL-stars mean into 0.0). ``stats`` may supply
    precomputed ``business_review_stats``; otherwise count and mean are aggregated here.
    """
    if stats is None:
        metrics = review_metrics(stg_reviews.where(F.col("business_id").isNotNull()))
    else:
        metrics = stats.select("business_id", "total_reviews",
                               F.col("actual_avg_rating").alias("avg_rating"))
    joined = stg_businesses.join(metrics, on="business_id", how="left")
    total = F.col("total_reviews")
    rating = round_half_up(F.col("avg_rating"), 2)
    if fill_missing:
        total = F.coalesce(total, F.lit(0).cast("bigint"))
        rating = F.coalesce(rating, F.lit(0.0))
    return joined.select(
        "business_id", "name", "address", "city", "state", "postal_code", "latitude",
        "longitude", F.col("stars").alias("original_stars"),
        F.col("review_count").alias("original_review_count"), "is_open", "categories",
        total.alias("total_reviews"), rating.alias("avg_rating"),
    ).select(*DIM_BUSINESS_FIELDS)


def fact_reviews(stg_reviews: DataFrame) -> DataFrame:
    """Every staged review, unchanged, in the ten raw columns."""
    return stg_reviews.select(*REVIEW_FIELDS)


def fact_reviews_calendar(stg_reviews: DataFrame) -> DataFrame:
    """Every staged review with the UTC year and month of its review date."""
    return (stg_reviews
            .withColumn("review_month", utc_month(F.col("review_date")))
            .select(*FACT_CALENDAR_FIELDS))


def top_rated_businesses(stg_businesses: DataFrame, stg_reviews: DataFrame | None = None,
                         min_reviews: int = TOP_RATED_MIN_REVIEWS,
                         stats: DataFrame | None = None) -> DataFrame:
    """Every business with at least ``min_reviews`` reviews, ranked by rounded mean rating.

    Reviews are scanned once: count, mean and exact distinct reviewers come from one aggregate
    (or from precomputed ``stats``), which is filtered on the threshold before it meets the
    businesses. One row per distinct (business_id, name, city, state). Ordered by avg_rating and
    total_reviews descending, then business_id (and the other key columns) ascending. Every
    qualifying business appears.
    """
    per_business = business_review_stats(stg_reviews) if stats is None else stats
    qualified = per_business.where(F.col("total_reviews") >= min_reviews)
    businesses = stg_businesses.select("business_id", "name", "city", "state").distinct()
    avg_rating = F.coalesce(round_half_up(F.col("actual_avg_rating"), 2), F.lit(0.0))
    return (businesses.join(qualified, on="business_id", how="inner")
            .withColumn("avg_rating", avg_rating)
            .withColumn("rating_category", rating_category(F.col("avg_rating")))
            .select(*TOP_RATED_FIELDS)
            .orderBy(*top_rated_order()))


def rating_tier_counts(top_rated: DataFrame) -> DataFrame:
    """Ranked businesses and their reviews per rating tier."""
    return top_rated.groupBy("rating_category").agg(
        F.count(F.lit(1)).alias("n_businesses"),
        F.sum("total_reviews").cast("bigint").alias("n_reviews"))


def rating_tier_by_state(top_rated: DataFrame) -> DataFrame:
    """Ranked businesses per (state, rating tier); state is the exact stored text."""
    return top_rated.groupBy("state", "rating_category").agg(
        F.count(F.lit(1)).alias("n_businesses"))


# -- the same results in DuckDB SQL -------------------------------------------------------------

_METRICS_CTE = """,
metrics AS (
    SELECT business_id, count(*) AS total_reviews,
           CAST(round(CAST(avg(stars) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_rating
    FROM stg_reviews WHERE business_id IS NOT NULL GROUP BY business_id
),
dim_business AS (
    SELECT b.business_id, b.name, b.address, b.city, b.state, b.postal_code, b.latitude,
           b.longitude, b.stars AS original_stars, b.review_count AS original_review_count,
           b.is_open, b.categories, m.total_reviews, m.avg_rating
    FROM stg_businesses b LEFT JOIN metrics m ON b.business_id = m.business_id
),
dim_business_zero_filled AS (
    SELECT business_id, name, address, city, state, postal_code, latitude, longitude,
           original_stars, original_review_count, is_open, categories,
           coalesce(total_reviews, 0) AS total_reviews, coalesce(avg_rating, 0.0) AS avg_rating
    FROM dim_business
),
review_stats AS (
    SELECT business_id, count(*) AS total_reviews, avg(stars) AS actual_avg_rating,
           count(DISTINCT user_id) AS unique_customers
    FROM stg_reviews WHERE business_id IS NOT NULL GROUP BY business_id
    HAVING count(*) >= 10
),
top_rated_businesses AS (
    SELECT b.business_id, b.name, b.city, b.state,
           coalesce(CAST(round(CAST(s.actual_avg_rating AS DECIMAL(38, 10)), 2) AS DOUBLE), 0.0) AS avg_rating,
           s.total_reviews, s.unique_customers, s.actual_avg_rating
    FROM (SELECT DISTINCT business_id, name, city, state FROM stg_businesses) b
    JOIN review_stats s ON b.business_id = s.business_id
),
top_rated AS (
    SELECT *, CASE WHEN avg_rating >= 4.5 THEN 'Elite' WHEN avg_rating >= 4.0 THEN 'Excellent'
                   WHEN avg_rating >= 3.5 THEN 'Good' WHEN avg_rating >= 3.0 THEN 'Average'
                   ELSE 'Below Average' END AS rating_category
    FROM top_rated_businesses
)
"""

MARTS_CTES_SQL = STAGING_CTES_SQL + _METRICS_CTE

DIM_BUSINESS_SQL = MARTS_CTES_SQL + "SELECT * FROM dim_business"

DIM_BUSINESS_ZERO_FILLED_SQL = MARTS_CTES_SQL + "SELECT * FROM dim_business_zero_filled"

FACT_REVIEWS_SQL = STAGING_CTES_SQL + "SELECT * FROM stg_reviews"

FACT_REVIEWS_CALENDAR_SQL = STAGING_CTES_SQL + """
SELECT review_id, user_id, business_id, stars, review_date, text, useful, funny, cool,
       review_year, CAST(month(review_date) AS INTEGER) AS review_month
FROM stg_reviews"""

BUSINESS_REVIEW_STATS_SQL = STAGING_CTES_SQL + """
SELECT business_id, count(*) AS total_reviews, avg(stars) AS actual_avg_rating,
       count(DISTINCT user_id) AS unique_customers
FROM stg_reviews WHERE business_id IS NOT NULL GROUP BY business_id"""

TOP_RATED_BUSINESSES_SQL = MARTS_CTES_SQL + """
SELECT business_id, name, city, state, avg_rating, total_reviews, unique_customers,
       actual_avg_rating, rating_category
FROM top_rated ORDER BY avg_rating DESC, total_reviews DESC, business_id"""

RATING_TIER_COUNTS_SQL = MARTS_CTES_SQL + """
SELECT rating_category, count(*) AS n_businesses, CAST(sum(total_reviews) AS BIGINT) AS n_reviews
FROM top_rated GROUP BY rating_category"""

RATING_TIER_BY_STATE_SQL = MARTS_CTES_SQL + """
SELECT state, rating_category, count(*) AS n_businesses
FROM top_rated GROUP BY state, rating_category"""
