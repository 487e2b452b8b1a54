"""Quality suites over the staging views and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.quality import (
    MART_GATE, accepted_range, accepted_values, check_report, check_unique, duplicate_keys,
    null_key_check, null_violations,
)
from starmart.plans.marts import MARTS_CTES_SQL
from starmart.plans.staging import STAGING_CTES_SQL

ACCEPTED_STARS = (1.0, 2.0, 3.0, 4.0, 5.0)
STARS_RANGE = (1, 5)
AVG_RATING_RANGE = (0, 5)


def review_id_null_violations(stg_reviews: DataFrame) -> DataFrame:
    """Failing rows of the not-null test on review_id."""
    return null_violations(stg_reviews, "review_id")


def duplicate_review_ids(fact: DataFrame) -> DataFrame:
    return duplicate_keys(fact, "review_id")


def duplicate_business_ids(dim: DataFrame) -> DataFrame:
    return duplicate_keys(dim, "business_id")


def review_stars_accepted_values(fact: DataFrame) -> DataFrame:
    """Star values outside 1, 2, 3, 4, 5, with their row counts."""
    return accepted_values(fact, "stars", ACCEPTED_STARS)


def review_stars_range_violations(fact: DataFrame) -> DataFrame:
    """Star values outside the inclusive range 1 to 5, with their row counts."""
    return accepted_range(fact, "stars", *STARS_RANGE)


def avg_rating_range_violations(dim: DataFrame) -> DataFrame:
    """Dimension average ratings outside the inclusive range 0 to 5, with their row counts."""
    return accepted_range(dim, "avg_rating", *AVG_RATING_RANGE)


def mart_unique_checks(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Row count against distinct key count for both marts; one NULL key already fails."""
    return (check_unique(dim, "business_id", "dim_business unique business_ids")
            .unionByName(check_unique(fact, "review_id", "fact_reviews unique review_ids")))


def null_key_counts(stg_businesses: DataFrame, stg_reviews: DataFrame, dim: DataFrame,
                    fact: DataFrame) -> DataFrame:
    """NULL keys of the staging views and marts, each check passing only at zero."""
    return (null_key_check(stg_businesses, "stg_businesses", "business_id")
            .unionByName(null_key_check(stg_reviews, "stg_reviews", "review_id"))
            .unionByName(null_key_check(dim, "dim_business", "business_id"))
            .unionByName(null_key_check(fact, "fact_reviews", "review_id")))


def _test_rows(counts: DataFrame, tests) -> DataFrame:
    """Rows of (test_name, relation, column_name, failures, status) from one row of counts.

    ``tests`` lists (test name, relation, column, count column); the rows come out of the single
    counts row with ``inline``, so the checked relation is read once for all of them.
    """
    rows = F.array(*[
        F.struct(F.lit(name).alias("test_name"), F.lit(relation).alias("relation"),
                 F.lit(column).alias("column_name"),
                 F.col(count).cast("bigint").alias("failures"))
        for name, relation, column, count in tests])
    return (counts.select(F.inline(rows))
            .withColumn("status", F.when(F.col("failures") == 0, F.lit("PASS"))
                        .otherwise(F.lit("FAIL"))))


def key_and_range_failures(df: DataFrame, key: str, column: str, low, high) -> DataFrame:
    """One row from one scan: NULL keys, repeated non-NULL keys, distinct values out of range.

    ``GROUPING SETS ((key), (bad value))`` feeds both groupings from the same scan and shuffle:
    the key grouping gives the NULL-key row count and the keys on more than one row (partially
    aggregated, so a hot key is combined before the shuffle); the value grouping gives the
    distinct non-NULL values outside the inclusive bounds.
    """
    bad = F.when(F.col(column).isNotNull() & ~F.col(column).between(low, high), F.col(column))
    grouped = (df.select(F.col(key).alias("_key"), bad.alias("_bad"))
               .groupingSets([["_key"], ["_bad"]], "_key", "_bad")
               .agg(F.count(F.lit(1)).alias("_n"), F.grouping_id().alias("_set")))
    by_key = F.col("_set") == 1   # grouped by _key, _bad aggregated away
    by_bad = F.col("_set") == 2   # grouped by _bad
    return grouped.agg(
        F.coalesce(F.sum(F.when(by_key & F.col("_key").isNull(), F.col("_n"))), F.lit(0))
        .alias("nulls"),
        F.count_if(by_key & F.col("_key").isNotNull() & (F.col("_n") > 1)).alias("repeated"),
        F.count_if(by_bad & F.col("_bad").isNotNull()).alias("out_of_range"))


def model_test_suite(stg_businesses: DataFrame, stg_reviews: DataFrame, dim: DataFrame,
                     fact: DataFrame) -> DataFrame:
    """The eight declared data tests, one row each with its failure count and status.

    not_null counts NULL rows; unique counts distinct non-NULL values on more than one row;
    accepted_range counts distinct non-NULL values outside the inclusive bounds. Each relation
    is scanned once for all of its tests.
    """
    def tests_of(df, relation, key, column, low, high):
        counts = key_and_range_failures(df, key, column, low, high)
        return _test_rows(counts, [
            (f"not_null_{relation}_{key}", relation, key, "nulls"),
            (f"unique_{relation}_{key}", relation, key, "repeated"),
            (f"accepted_range_{relation}_{column}", relation, column, "out_of_range")])

    def not_null(df, relation, key):
        counts = df.agg(F.count_if(F.col(key).isNull()).alias("nulls"))
        return _test_rows(counts, [(f"source_not_null_{relation}_{key}", relation, key, "nulls")])

    report = tests_of(dim, "dim_business", "business_id", "avg_rating", *AVG_RATING_RANGE)
    for part in (tests_of(fact, "fact_reviews", "review_id", "stars", *STARS_RANGE),
                 not_null(stg_businesses, "stg_businesses", "business_id"),
                 not_null(stg_reviews, "stg_reviews", "review_id")):
        report = report.unionByName(part)
    return report


def mart_gate_report(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """The transformation gate's report: both marts non-empty, no NULL dimension key."""
    return check_report({"dim_business": dim, "fact_reviews": fact}, MART_GATE)


# -- the same results in DuckDB SQL -------------------------------------------------------------

REVIEW_ID_NULL_VIOLATIONS_SQL = STAGING_CTES_SQL + """
SELECT * FROM stg_reviews WHERE review_id IS NULL"""

DUPLICATE_REVIEW_IDS_SQL = STAGING_CTES_SQL + """
SELECT review_id AS unique_field, count(*) AS n_records FROM stg_reviews
WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1"""

DUPLICATE_BUSINESS_IDS_SQL = STAGING_CTES_SQL + """
SELECT business_id AS unique_field, count(*) AS n_records FROM stg_businesses
WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(*) > 1"""

REVIEW_STARS_ACCEPTED_VALUES_SQL = STAGING_CTES_SQL + """
SELECT stars AS value_field, count(*) AS n_records FROM stg_reviews
WHERE stars IS NOT NULL AND stars NOT IN (1, 2, 3, 4, 5) GROUP BY stars"""

REVIEW_STARS_RANGE_VIOLATIONS_SQL = STAGING_CTES_SQL + """
SELECT stars AS value_field, count(*) AS n_records FROM stg_reviews
WHERE stars < 1 OR stars > 5 GROUP BY stars"""

AVG_RATING_RANGE_VIOLATIONS_SQL = MARTS_CTES_SQL + """
SELECT avg_rating AS value_field, count(*) AS n_records FROM dim_business
WHERE avg_rating < 0 OR avg_rating > 5 GROUP BY avg_rating"""

MART_UNIQUE_CHECKS_SQL = MARTS_CTES_SQL + """
SELECT 'dim_business unique business_ids' AS test, count(*) AS total,
       count(DISTINCT business_id) AS unique_count,
       CASE WHEN count(*) = count(DISTINCT business_id) THEN 'PASS' ELSE 'FAIL' END AS status
FROM dim_business
UNION ALL
SELECT 'fact_reviews unique review_ids', count(*), count(DISTINCT review_id),
       CASE WHEN count(*) = count(DISTINCT review_id) THEN 'PASS' ELSE 'FAIL' END
FROM stg_reviews"""

NULL_KEY_COUNTS_SQL = STAGING_CTES_SQL + """
SELECT 'stg_businesses' AS relation, 'business_id' AS column_name,
       count(*) FILTER (WHERE business_id IS NULL) AS null_count,
       count(*) FILTER (WHERE business_id IS NULL) = 0 AS passed FROM stg_businesses
UNION ALL
SELECT 'stg_reviews', 'review_id', count(*) FILTER (WHERE review_id IS NULL),
       count(*) FILTER (WHERE review_id IS NULL) = 0 FROM stg_reviews
UNION ALL
SELECT 'dim_business', 'business_id', count(*) FILTER (WHERE business_id IS NULL),
       count(*) FILTER (WHERE business_id IS NULL) = 0 FROM stg_businesses
UNION ALL
SELECT 'fact_reviews', 'review_id', count(*) FILTER (WHERE review_id IS NULL),
       count(*) FILTER (WHERE review_id IS NULL) = 0 FROM stg_reviews"""

MODEL_TEST_SUITE_SQL = MARTS_CTES_SQL + """
SELECT test_name, relation, column_name, failures,
       CASE WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (
  SELECT 'not_null_dim_business_business_id' AS test_name, 'dim_business' AS relation,
         'business_id' AS column_name,
         (SELECT count(*) FROM dim_business WHERE business_id IS NULL) AS failures
  UNION ALL
  SELECT 'unique_dim_business_business_id', 'dim_business', 'business_id',
         (SELECT count(*) FROM (SELECT business_id FROM dim_business WHERE business_id IS NOT NULL
                                GROUP BY business_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'accepted_range_dim_business_avg_rating', 'dim_business', 'avg_rating',
         (SELECT count(DISTINCT avg_rating) FROM dim_business WHERE avg_rating < 0 OR avg_rating > 5)
  UNION ALL
  SELECT 'not_null_fact_reviews_review_id', 'fact_reviews', 'review_id',
         (SELECT count(*) FROM stg_reviews WHERE review_id IS NULL)
  UNION ALL
  SELECT 'unique_fact_reviews_review_id', 'fact_reviews', 'review_id',
         (SELECT count(*) FROM (SELECT review_id FROM stg_reviews WHERE review_id IS NOT NULL
                                GROUP BY review_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'accepted_range_fact_reviews_stars', 'fact_reviews', 'stars',
         (SELECT count(DISTINCT stars) FROM stg_reviews WHERE stars < 1 OR stars > 5)
  UNION ALL
  SELECT 'source_not_null_stg_businesses_business_id', 'stg_businesses', 'business_id',
         (SELECT count(*) FROM stg_businesses WHERE business_id IS NULL)
  UNION ALL
  SELECT 'source_not_null_stg_reviews_review_id', 'stg_reviews', 'review_id',
         (SELECT count(*) FROM stg_reviews WHERE review_id IS NULL)
)"""

TRANSFORM_QUALITY_GATE_SQL = MARTS_CTES_SQL + """
SELECT 'dim_business_not_empty' AS check_name, 'dim_business' AS relation,
       count(*) AS observed, count(*) > 0 AS passed FROM dim_business
UNION ALL
SELECT 'fact_reviews_not_empty', 'fact_reviews', count(*), count(*) > 0 FROM stg_reviews
UNION ALL
SELECT 'dim_business_null_business_id', 'dim_business',
       count(*) FILTER (WHERE business_id IS NULL),
       count(*) FILTER (WHERE business_id IS NULL) = 0 FROM dim_business"""
