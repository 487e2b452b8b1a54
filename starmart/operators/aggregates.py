"""Per-key review aggregates.

All of them are hash aggregates with a partial (map-side) step, so a business or user holding a
large share of the reviews is combined inside each input partition before the shuffle and never
lands whole in one task. Exact distinct counts add one shuffle on (key, distinct column), which
also spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def review_metrics(reviews: DataFrame, key: str = "business_id", value: str = "stars") -> DataFrame:
    """Rows and mean of non-NULL values per key; NULL keys form one group.

    ``total_reviews`` counts every row (NULL values included); ``avg_rating`` is the unrounded
    mean of non-NULL values, NULL when there are none.
    """
    return reviews.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg(value).alias("avg_rating"),
    )


def distinct_customers(reviews: DataFrame, key: str = "business_id", user: str = "user_id",
                       value: str = "stars") -> DataFrame:
    """Exact distinct non-NULL users and the unrounded mean value per non-NULL key."""
    return (reviews.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count_distinct(user).alias("unique_customers"),
                 F.avg(value).alias("actual_avg_rating")))


def approx_distinct_customers(reviews: DataFrame, key: str = "business_id",
                              user: str = "user_id", lg_buckets: int = 14) -> DataFrame:
    """Row count and HyperLogLog estimate of distinct non-NULL users per non-NULL key.

    One shuffle on the key with mergeable sketches of up to 2 to the ``lg_buckets`` buckets (14
    keeps the estimate within a few percent). A sketch starts as a short list of hashes, so a key
    with few users is counted exactly in practice and takes little memory.
    """
    return (reviews.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("total_reviews"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(user, lg_buckets)).cast("double")
                 .alias("approx_unique_customers")))


def value_counts(df: DataFrame, column: str, min_count: int = 1, name: str = "n_records",
                 where: Column | None = None) -> DataFrame:
    """Rows per value of a column (NULL is a value), optionally kept only at ``min_count`` or more."""
    source = df if where is None else df.where(where)
    counted = source.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    if min_count > 1:
        counted = counted.where(F.col(name) >= min_count)
    return counted


def row_count(df: DataFrame, label: str | None = None) -> DataFrame:
    """A one-row global count, optionally beside a literal label."""
    cols = [F.count(F.lit(1)).alias("row_count")]
    if label is not None:
        cols.insert(0, F.lit(label).alias("relation"))
    return df.agg(*cols)


def global_distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Total rows and exact distinct non-NULL values of a column, in one row."""
    return df.agg(F.count(F.lit(1)).alias("total"),
                  F.count_distinct(column).alias("unique_count"))
