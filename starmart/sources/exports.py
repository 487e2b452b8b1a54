"""Bulk business and review exports, and their typed projections (the raw table rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casts import to_float, to_int
from starmart.functions.timestamps import parse_review_timestamp, utc_year
from starmart.schemas import BUSINESS_EXPORT_TEXT_SCHEMA, REVIEW_EXPORT_TEXT_SCHEMA


def read_export(spark: SparkSession, path: str, kind: str | None = None,
                fmt: str | None = None) -> DataFrame:
    """Read a bulk export.

    ``fmt`` is 'parquet' or 'json'; when omitted it follows the file extension (``.json``,
    ``.jsonl``, ``.ndjson`` mean JSON, anything else Parquet). Parquet keeps its native types.
    JSON Lines is read with every known field as text, in PERMISSIVE mode, so a malformed line
    becomes an all-NULL row and a quoted number is kept for the typed projection; ``kind``
    ('businesses' or 'reviews') picks the field list.
    """
    if fmt is None:
        fmt = "json" if path.rstrip("/").endswith((".json", ".jsonl", ".ndjson")) else "parquet"
    if fmt == "json":
        if kind not in ("businesses", "reviews"):
            raise ValueError("a JSON export needs kind='businesses' or kind='reviews'")
        schema = BUSINESS_EXPORT_TEXT_SCHEMA if kind == "businesses" else REVIEW_EXPORT_TEXT_SCHEMA
        return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    if fmt != "parquet":
        raise ValueError(f"unsupported export format {fmt!r}")
    return spark.read.parquet(path)


def _string_col(df: DataFrame, name: str):
    if name in df.columns:
        return F.col(name).try_cast("string")
    return F.lit(None).cast("string")


def _typed(df: DataFrame, name: str, kind: str, booleans: bool = False):
    if name not in df.columns:
        return F.lit(None).cast(kind)
    source_type = df.schema[name].dataType
    if kind == "float":
        return to_float(F.col(name), source_type)
    return to_int(F.col(name), source_type, booleans=booleans)


def typed_businesses(raw: DataFrame) -> DataFrame:
    """Twelve typed business columns, one row per export row (no filter, no dedup).

    Text is kept exactly; coordinates and stars become FLOAT; review_count and is_open INT,
    NULL outside the 32-bit range. Nested attributes, hours and unknown fields are dropped.
    """
    return raw.select(
        _string_col(raw, "business_id").alias("business_id"),
        _string_col(raw, "name").alias("name"),
        _string_col(raw, "address").alias("address"),
        _string_col(raw, "city").alias("city"),
        _string_col(raw, "state").alias("state"),
        _string_col(raw, "postal_code").alias("postal_code"),
        _typed(raw, "latitude", "float").alias("latitude"),
        _typed(raw, "longitude", "float").alias("longitude"),
        _typed(raw, "stars", "float").alias("stars"),
        _typed(raw, "review_count", "int", booleans=True).alias("review_count"),
        _typed(raw, "is_open", "int", booleans=True).alias("is_open"),
        _string_col(raw, "categories").alias("categories"),
    )


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Ten typed review columns, one row per export row.

    ``date`` becomes ``review_date`` (UTC; NULL when unparseable) and ``review_year`` its UTC
    calendar year. Votes outside the 32-bit range become NULL.
    """
    review_date = parse_review_timestamp(_string_col(raw, "date"))
    return raw.select(
        _string_col(raw, "review_id").alias("review_id"),
        _string_col(raw, "user_id").alias("user_id"),
        _string_col(raw, "business_id").alias("business_id"),
        _typed(raw, "stars", "float").alias("stars"),
        _typed(raw, "useful", "int").alias("useful"),
        _typed(raw, "funny", "int").alias("funny"),
        _typed(raw, "cool", "int").alias("cool"),
        _string_col(raw, "text").alias("text"),
        review_date.alias("review_date"),
    ).withColumn("review_year", utc_year(F.col("review_date")))


def unparsed_review_dates(raw: DataFrame) -> DataFrame:
    """Export rows whose date text is not an accepted review date form (review_date NULL)."""
    return (raw.where(parse_review_timestamp(_string_col(raw, "date")).isNull())
            .select(_string_col(raw, "review_id").alias("review_id"),
                    _string_col(raw, "business_id").alias("business_id"),
                    _string_col(raw, "date").alias("date")))
