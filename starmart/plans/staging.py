"""Staging: stored views over the raw tables, without cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmart.functions.timestamps import review_date_sql
from starmart.schemas import BUSINESS_FIELDS, REVIEW_FIELDS
from starmart.sources.catalog import Warehouse

# Model form of the staging business view: the supplied rating and count are prefixed.
RENAMED_BUSINESS_COLUMNS = tuple(
    {"stars": "stars AS original_stars",
     "review_count": "review_count AS original_review_count"}.get(c, c)
    for c in BUSINESS_FIELDS)


def create_business_view(wh: Warehouse) -> DataFrame:
    """Create or replace ``stg_businesses`` over the raw business table."""
    return wh.create_view(
        wh.transform("stg_businesses"),
        f"SELECT {', '.join(BUSINESS_FIELDS)} FROM {wh.raw('businesses')}")


def create_review_view(wh: Warehouse) -> DataFrame:
    """Create or replace ``stg_reviews`` over the raw review table."""
    return wh.create_view(
        wh.transform("stg_reviews"),
        f"SELECT {', '.join(REVIEW_FIELDS)} FROM {wh.raw('reviews')}")


def create_staging_views(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Create or replace both staging views over the raw tables."""
    return create_business_view(wh), create_review_view(wh)


def create_renamed_business_view(wh: Warehouse, name: str = "stg_businesses_renamed") -> DataFrame:
    """The model form of the staging business view, with ``original_`` prefixes, stored in the
    staging database."""
    return wh.create_view(
        wh.staging(name),
        f"SELECT {', '.join(RENAMED_BUSINESS_COLUMNS)} FROM {wh.raw('businesses')}")


# Model form of the staging review view: nine columns in model order, without review_year.
MODEL_REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "review_date", "text",
                        "useful", "funny", "cool")


def create_review_model_view(wh: Warehouse, name: str = "stg_reviews_model") -> DataFrame:
    """The model form of the staging review view: nine columns, the partition year left out,
    stored in the staging database."""
    return wh.create_view(
        wh.staging(name),
        f"SELECT {', '.join(MODEL_REVIEW_COLUMNS)} FROM {wh.raw('reviews')}")


def staging_audit(wh: Warehouse) -> DataFrame:
    """After staging: does each staging view exist, and how many rows does it return."""
    from starmart.operators.quality import relation_audit
    return relation_audit(wh.spark, [
        ("staging", "stg_businesses", wh.transform("stg_businesses")),
        ("staging", "stg_reviews", wh.transform("stg_reviews")),
    ]).drop("layer")


# DuckDB over the raw export tables: the typed staging relations every other DuckDB statement
# starts from. Review dates accept 'YYYY-MM-DD', 'YYYY-MM-DD HH:MM:SS[.f]' (UTC) and ISO 8601
# with 'T' and an offset, converted to UTC.
STAGING_CTES_SQL = r"""
WITH stg_businesses AS (
    SELECT business_id, name, address, city, state, postal_code,
           CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude,
           CAST(stars AS FLOAT) AS stars, TRY_CAST(review_count AS INTEGER) AS review_count,
           TRY_CAST(is_open AS INTEGER) AS is_open, categories
    FROM businesses
),
parsed_reviews AS (
    SELECT *, """ + review_date_sql("date") + r""" AS review_date
    FROM reviews
),
stg_reviews AS (
    SELECT review_id, user_id, business_id, CAST(stars AS FLOAT) AS stars,
           TRY_CAST(useful AS INTEGER) AS useful, TRY_CAST(funny AS INTEGER) AS funny,
           TRY_CAST(cool AS INTEGER) AS cool, text, review_date,
           CAST(year(review_date) AS INTEGER) AS review_year
    FROM parsed_reviews
)
"""

STG_BUSINESSES_SQL = STAGING_CTES_SQL + "SELECT * FROM stg_businesses"

STG_REVIEWS_SQL = STAGING_CTES_SQL + "SELECT * FROM stg_reviews"

STG_REVIEWS_MODEL_SQL = STAGING_CTES_SQL + """
SELECT review_id, user_id, business_id, stars, review_date, text, useful, funny, cool
FROM stg_reviews"""

STG_BUSINESSES_RENAMED_SQL = STAGING_CTES_SQL + """
SELECT business_id, name, address, city, state, postal_code, latitude, longitude,
       stars AS original_stars, review_count AS original_review_count, is_open, categories
FROM stg_businesses"""
