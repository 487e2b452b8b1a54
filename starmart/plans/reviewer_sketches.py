"""Distinct reviewers per business and year, kept as mergeable sketches that a delivery updates by year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.deliveries import apply_review_delivery, latest_review_lines
from starmart.schemas import REVIEW_FIELDS
from starmart.sources.catalog import Warehouse

#: Sketches of 2 to this number of buckets err by less than one percent in most cases; small counts are exact.
LG_BUCKETS = 14


def summarised(reviews: DataFrame) -> DataFrame:
    """Per business and review year the number of reviews and a sketch of their reviewers."""
    return reviews.where("business_id is not null and review_year is not null").groupBy("business_id", "review_year").agg(
        F.count("*").alias("n_reviews"), F.hll_sketch_agg("user_id", LG_BUCKETS).alias("reviewers"))


def store_summaries(wh: Warehouse) -> DataFrame:
    """Summarise all stored reviews once; deliveries keep the result current."""
    return wh.write_table(summarised(wh.spark.table(wh.raw("reviews"))), wh.transform("reviewer_sketches"))


def touched_years(reviews: DataFrame, review_lines: DataFrame) -> list[int]:
    """Review years that a delivery changes: those of its new values and those of the values they replace."""
    new = latest_review_lines(review_lines).select("review_id", F.struct(*REVIEW_FIELDS).alias("new"))
    old = reviews.select("review_id", F.struct(*REVIEW_FIELDS).alias("old"))
    changed = new.join(old, "review_id", "left").where(~F.col("new").eqNullSafe(F.col("old")))
    years = changed.select(F.explode(F.array("new.review_year", "old.review_year")).alias("year")).distinct()
    return sorted(row["year"] for row in years.where("year is not null").collect())


def apply_delivery(wh: Warehouse, review_lines: DataFrame) -> DataFrame:
    """Merge a delivery into the stored reviews and summarise the years it touches again.

    Reviews of other years are not read for it, and a delivery that was applied before touches none.
    """
    name = wh.transform("reviewer_sketches")
    years = touched_years(wh.spark.table(wh.raw("reviews")), review_lines)
    reviews = apply_review_delivery(wh, review_lines)
    if not years:
        return wh.spark.table(name)
    touched = F.col("review_year").isin(years)
    return wh.write_table(wh.spark.table(name).where(~touched).unionByName(summarised(reviews.where(touched))), name)


def audience(sketches: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per business and year, and up to the end of that year."""
    so_far = Window.partitionBy("business_id").orderBy("review_year")
    return sketches.select(
        "business_id", "review_year", "n_reviews",
        F.hll_sketch_estimate("reviewers").cast("double").alias("approx_reviewers"),
        F.hll_sketch_estimate(F.hll_union_agg("reviewers").over(so_far)).cast("double").alias("approx_reviewers_to_date"))
