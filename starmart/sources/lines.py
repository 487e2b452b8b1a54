"""Delivered line feeds: one JSON object per line, with delivery metadata.

A feed row carries ``line_id`` (unique, in delivery order), ``source_file``, ``arrived_at`` and
the raw ``line``. Parsing is one ``from_json`` per line, JVM side; unreadable lines are kept as
rows with NULL fields (parse), or listed for quarantine (corrupt_lines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.casts import json_float, json_float_sql, json_int, json_int_sql
from starmart.functions.json_lines import parse_json_object
from starmart.functions.timestamps import parse_review_timestamp, review_date_sql, utc_year
from starmart.schemas import BUSINESS_FIELDS, LINE_FEED_SCHEMA, REVIEW_SOURCE_FIELDS

FEED_COLUMNS = ("line_id", "source_file", "arrived_at")


def read_line_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a line feed stored as Parquet (a file or a folder of files)."""
    return spark.read.schema(LINE_FEED_SCHEMA).parquet(path)


def _with_record(lines: DataFrame, fields, keep_line: bool = False) -> DataFrame:
    record, valid = parse_json_object(F.col("line"), fields)
    carried = FEED_COLUMNS + (("line",) if keep_line else ())
    return lines.select(*carried, record.alias("_record"), valid.alias("json_valid"))


def review_line_records(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed review columns of every line, plus ``json_valid`` (false for unreadable lines).

    With ``keep_line`` the raw text stays as well, for quarantining unreadable lines from the
    same parse.
    """
    parsed = _with_record(lines, REVIEW_SOURCE_FIELDS, keep_line)
    rec = F.col("_record")
    review_date = parse_review_timestamp(rec["date"])
    return parsed.select(
        *FEED_COLUMNS, *(("line",) if keep_line else ()),
        rec["review_id"].alias("review_id"),
        rec["user_id"].alias("user_id"),
        rec["business_id"].alias("business_id"),
        json_float(rec["stars"]).alias("stars"),
        json_int(rec["useful"]).alias("useful"),
        json_int(rec["funny"]).alias("funny"),
        json_int(rec["cool"]).alias("cool"),
        rec["text"].alias("text"),
        review_date.alias("review_date"),
        "json_valid",
    ).withColumn("review_year", utc_year(F.col("review_date")))


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """One typed review row per delivered line; unreadable lines give NULL review columns."""
    return review_line_records(lines).select(
        *FEED_COLUMNS, "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool",
        "text", "review_date", "review_year")


def business_line_records(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Typed twelve business columns of every line, plus ``json_valid``, and the raw text with ``keep_line``."""
    parsed = _with_record(lines, BUSINESS_FIELDS, keep_line)
    rec = F.col("_record")
    return parsed.select(
        *FEED_COLUMNS, *(("line",) if keep_line else ()),
        *[rec[name].alias(name) for name in ("business_id", "name", "address", "city", "state",
                                             "postal_code")],
        json_float(rec["latitude"]).alias("latitude"),
        json_float(rec["longitude"]).alias("longitude"),
        json_float(rec["stars"]).alias("stars"),
        json_int(rec["review_count"], booleans=True).alias("review_count"),
        json_int(rec["is_open"], booleans=True).alias("is_open"),
        rec["categories"].alias("categories"),
        "json_valid",
    )


def parse_business_lines(lines: DataFrame) -> DataFrame:
    """One typed business row per delivered line; unreadable lines give NULL business columns."""
    return business_line_records(lines).drop("json_valid")


def corrupt_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one valid JSON object, unchanged, for quarantine."""
    _, valid = parse_json_object(F.col("line"), ("_",))
    return lines.where(~valid).select(*FEED_COLUMNS, "line")


def delivery_file_summary(review_lines: DataFrame, business_lines: DataFrame) -> DataFrame:
    """Per delivered file of both feeds: line count, unreadable lines and arrival span."""
    def per_file(lines: DataFrame, feed: str) -> DataFrame:
        _, valid = parse_json_object(F.col("line"), ("_",))
        return (lines.groupBy("source_file")
                .agg(F.count(F.lit(1)).alias("n_lines"),
                     F.count_if(~valid).alias("n_corrupt"),
                     F.min("arrived_at").alias("first_arrival"),
                     F.max("arrived_at").alias("last_arrival"))
                .select("source_file", F.lit(feed).alias("feed"), "n_lines", "n_corrupt",
                        "first_arrival", "last_arrival"))

    return per_file(review_lines, "reviews").unionByName(per_file(business_lines, "businesses"))


# -- the same results in DuckDB SQL -------------------------------------------------------------
# ``j`` is the line when it is exactly one valid JSON object, else NULL; extraction from NULL is
# NULL, which gives the all-NULL columns of an unreadable line.

def _object_or_null(table: str) -> str:
    """Feed rows with ``arrived_at`` as a UTC wall-clock TIMESTAMP and ``j`` as above."""
    return (f"SELECT * REPLACE (timezone('UTC', arrived_at) AS arrived_at), "
            f"CASE WHEN json_valid(line) AND json_type(CASE WHEN json_valid(line) "
            f"THEN line END) = 'OBJECT' THEN line END AS j FROM {table}")


def _field(name: str) -> str:
    return f"json_extract_string(j, '$.{name}')"


PARSED_REVIEW_LINES_CTE_SQL = f"""
WITH review_line_objects AS ({_object_or_null("review_lines")}),
parsed_review_lines AS (
    SELECT line_id, source_file, arrived_at, j IS NOT NULL AS json_valid,
           {_field("review_id")} AS review_id, {_field("user_id")} AS user_id,
           {_field("business_id")} AS business_id,
           {json_float_sql(_field("stars"))} AS stars,
           {json_int_sql(_field("useful"))} AS useful,
           {json_int_sql(_field("funny"))} AS funny,
           {json_int_sql(_field("cool"))} AS cool,
           {_field("text")} AS text,
           {review_date_sql(_field("date"))} AS review_date
    FROM review_line_objects
),
typed_review_lines AS (
    SELECT *, CAST(year(review_date) AS INTEGER) AS review_year FROM parsed_review_lines
)
"""

PARSED_BUSINESS_LINES_CTE_SQL = f"""
WITH business_line_objects AS ({_object_or_null("business_lines")}),
typed_business_lines AS (
    SELECT line_id, source_file, arrived_at, j IS NOT NULL AS json_valid,
           {", ".join(f"{_field(c)} AS {c}" for c in ("business_id", "name", "address", "city", "state", "postal_code"))},
           {json_float_sql(_field("latitude"))} AS latitude,
           {json_float_sql(_field("longitude"))} AS longitude,
           {json_float_sql(_field("stars"))} AS stars,
           {json_int_sql(_field("review_count"), booleans=True)} AS review_count,
           {json_int_sql(_field("is_open"), booleans=True)} AS is_open,
           {_field("categories")} AS categories
    FROM business_line_objects
)
"""

PARSE_REVIEW_LINES_SQL = PARSED_REVIEW_LINES_CTE_SQL + """
SELECT line_id, source_file, arrived_at, review_id, user_id, business_id, stars, useful, funny,
       cool, text, review_date, review_year
FROM typed_review_lines"""

PARSE_BUSINESS_LINES_SQL = PARSED_BUSINESS_LINES_CTE_SQL + """
SELECT line_id, source_file, arrived_at, business_id, name, address, city, state, postal_code,
       latitude, longitude, stars, review_count, is_open, categories
FROM typed_business_lines"""

CORRUPT_REVIEW_LINES_SQL = f"""
WITH o AS ({_object_or_null("review_lines")})
SELECT line_id, source_file, arrived_at, line FROM o WHERE j IS NULL"""

CORRUPT_BUSINESS_LINES_SQL = f"""
WITH o AS ({_object_or_null("business_lines")})
SELECT line_id, source_file, arrived_at, line FROM o WHERE j IS NULL"""

DELIVERY_FILE_SUMMARY_SQL = f"""
WITH r AS ({_object_or_null("review_lines")}), b AS ({_object_or_null("business_lines")})
SELECT source_file, 'reviews' AS feed, count(*) AS n_lines,
       count(*) FILTER (WHERE j IS NULL) AS n_corrupt, min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival
FROM r GROUP BY source_file
UNION ALL
SELECT source_file, 'businesses', count(*), count(*) FILTER (WHERE j IS NULL), min(arrived_at),
       max(arrived_at)
FROM b GROUP BY source_file"""

STREAM_REVIEW_LINES_INGEST_SQL = PARSED_REVIEW_LINES_CTE_SQL + """
SELECT line_id, review_id, user_id, business_id, stars, useful, funny, cool, text, review_date,
       review_year
FROM typed_review_lines WHERE json_valid"""

STREAM_BUSINESS_REVIEW_METRICS_SQL = PARSED_REVIEW_LINES_CTE_SQL + """
SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM typed_review_lines WHERE json_valid AND business_id IS NOT NULL GROUP BY business_id"""
