"""Column lists and types of the warehouse relations, in their stored order."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

# Raw business table: twelve typed columns of the business export.
BUSINESS_COLUMNS = (
    ("business_id", "string"), ("name", "string"), ("address", "string"), ("city", "string"),
    ("state", "string"), ("postal_code", "string"), ("latitude", "float"),
    ("longitude", "float"), ("stars", "float"), ("review_count", "int"), ("is_open", "int"),
    ("categories", "string"),
)
BUSINESS_FIELDS = tuple(name for name, _ in BUSINESS_COLUMNS)

# Fields of one review record in an export or a delivered line.
REVIEW_SOURCE_FIELDS = ("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
                        "text", "date")

# Raw review table: ten typed columns, partitioned by review_year.
REVIEW_COLUMNS = (
    ("review_id", "string"), ("user_id", "string"), ("business_id", "string"), ("stars", "float"),
    ("useful", "int"), ("funny", "int"), ("cool", "int"), ("text", "string"),
    ("review_date", "timestamp"), ("review_year", "int"),
)
REVIEW_FIELDS = tuple(name for name, _ in REVIEW_COLUMNS)

# Review fact with calendar columns, in its model column order.
FACT_CALENDAR_FIELDS = ("review_id", "user_id", "business_id", "stars", "review_date", "text",
                        "useful", "funny", "cool", "review_year", "review_month")

# Business dimension.
DIM_BUSINESS_FIELDS = ("business_id", "name", "address", "city", "state", "postal_code",
                       "latitude", "longitude", "original_stars", "original_review_count",
                       "is_open", "categories", "total_reviews", "avg_rating")

# Top-rated mart.
TOP_RATED_FIELDS = ("business_id", "name", "city", "state", "avg_rating", "total_reviews",
                    "unique_customers", "actual_avg_rating", "rating_category")

# Delivered line feeds.
LINE_FEED_SCHEMA = StructType([
    StructField("line_id", LongType()),
    StructField("source_file", StringType()),
    StructField("arrived_at", TimestampType()),
    StructField("line", StringType()),
])

_TYPES = {"string": StringType(), "float": FloatType(), "int": IntegerType(),
          "timestamp": TimestampType(), "bigint": LongType(), "double": DoubleType()}


def struct_of(columns) -> StructType:
    return StructType([StructField(name, _TYPES[kind]) for name, kind in columns])


# Bulk JSON exports are read with every field as text and typed afterwards, so a quoted number
# survives and the file is scanned once (no schema inference pass).
BUSINESS_EXPORT_TEXT_SCHEMA = StructType([StructField(n, StringType()) for n in BUSINESS_FIELDS])
REVIEW_EXPORT_TEXT_SCHEMA = StructType([StructField(n, StringType()) for n in REVIEW_SOURCE_FIELDS])
