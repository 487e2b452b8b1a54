"""Applying delivered line feeds to the raw tables: keyed upserts and year-partition refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.merge import latest_per_key, upsert
from starmart.plans.staging import STAGING_CTES_SQL
from starmart.schemas import BUSINESS_FIELDS, REVIEW_COLUMNS, REVIEW_FIELDS
from starmart.sources.catalog import Warehouse
from starmart.sources.lines import (
    PARSED_BUSINESS_LINES_CTE_SQL, PARSED_REVIEW_LINES_CTE_SQL, business_line_records,
    review_line_records,
)

DELIVERY_ORDER = ("arrived_at", "line_id")


def latest_review_lines(review_lines: DataFrame) -> DataFrame:
    """Per review_id, the valid delivered line with the greatest (arrived_at, line_id)."""
    records = review_line_records(review_lines).where(F.col("json_valid"))
    return latest_per_key(records, "review_id", DELIVERY_ORDER, REVIEW_FIELDS)


def latest_business_lines(business_lines: DataFrame) -> DataFrame:
    """Per business_id, the valid delivered line with the greatest (arrived_at, line_id)."""
    records = business_line_records(business_lines).where(F.col("json_valid"))
    return latest_per_key(records, "business_id", DELIVERY_ORDER, BUSINESS_FIELDS)


def merge_review_lines(reviews: DataFrame, review_lines: DataFrame) -> DataFrame:
    """Raw review rows after merging a delivery by review_id (replace all matches, insert new)."""
    return upsert(reviews.select(*REVIEW_FIELDS), latest_review_lines(review_lines),
                  "review_id", REVIEW_FIELDS)


def merge_business_lines(businesses: DataFrame, business_lines: DataFrame) -> DataFrame:
    """Raw business rows after merging a delivery by business_id."""
    return upsert(businesses.select(*BUSINESS_FIELDS), latest_business_lines(business_lines),
                  "business_id", BUSINESS_FIELDS)


def apply_review_delivery(wh: Warehouse, review_lines: DataFrame) -> DataFrame:
    """Merge delivered review lines into the raw review table and put the result in its place.

    A rerun with the same delivery rewrites the same rows: replaced rows get the same values and
    the previously inserted reviews now match themselves.
    """
    name = wh.raw("reviews")
    merged = merge_review_lines(wh.spark.table(name), review_lines)
    return wh.write_table(merged, name, fmt="orc", partition_by=("review_year",))


def apply_business_delivery(wh: Warehouse, business_lines: DataFrame) -> DataFrame:
    """Merge delivered business lines into the raw business table and put the result in its place."""
    name = wh.raw("businesses")
    merged = merge_business_lines(wh.spark.table(name), business_lines)
    return wh.write_table(merged, name, fmt="orc")


def refresh_review_years(wh: Warehouse, review_lines: DataFrame, years=(2024,)) -> DataFrame:
    """Replace only the review_year partitions in ``years`` with the delivery's rows of those years.

    One dynamic-partition overwrite rewrites exactly the partitions the delivery has rows for;
    a requested year without delivered rows is emptied, since its old rows must go too. Every
    other partition's files stay as they were.
    """
    spark = wh.spark
    name = wh.raw("reviews")
    wanted = sorted({int(y) for y in years})
    rows = (review_line_records(review_lines)
            .where(F.col("json_valid") & F.col("review_year").isin(wanted))
            .select(*REVIEW_FIELDS))
    delivered = {r.review_year for r in rows.select("review_year").distinct().collect()}
    # insertInto takes the overwrite mode from the session only; set it for this write alone.
    mode_key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(mode_key)
    spark.conf.set(mode_key, "dynamic")
    try:
        rows.write.mode("overwrite").insertInto(name)
    finally:
        spark.conf.set(mode_key, previous)
    columns = ", ".join(f"CAST(NULL AS {kind})" for column, kind in REVIEW_COLUMNS if column != "review_year")
    for year in wanted:
        if year not in delivered:
            # Overwriting with no rows empties the folder too, which a later application would attach again.
            spark.sql(f"INSERT OVERWRITE {name} PARTITION (review_year = {year}) SELECT {columns} WHERE false")
    wh.refresh(name)
    return spark.table(name)


# -- the same results in DuckDB SQL -------------------------------------------------------------

def _strip_with(sql: str) -> str:
    """A CTE block without its leading WITH, to append to another WITH list."""
    body = sql.strip()
    return body[len("WITH"):] if body.upper().startswith("WITH") else body


_REVIEW_COLS = ", ".join(REVIEW_FIELDS)
_BUSINESS_COLS = ", ".join(BUSINESS_FIELDS)

_MERGED_REVIEWS_CTE = f""",
latest_review_lines AS (
    SELECT * FROM typed_review_lines WHERE json_valid AND review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY arrived_at DESC, line_id DESC) = 1
),
merged_reviews AS (
    SELECT {", ".join(f"CASE WHEN l.review_id IS NOT NULL THEN l.{c} ELSE t.{c} END AS {c}" for c in REVIEW_FIELDS)}
    FROM stg_reviews t LEFT JOIN latest_review_lines l ON t.review_id = l.review_id
    UNION ALL
    SELECT {_REVIEW_COLS} FROM latest_review_lines l
    WHERE NOT EXISTS (SELECT 1 FROM stg_reviews t WHERE t.review_id = l.review_id)
)
"""

_MERGED_BUSINESSES_CTE = f""",
latest_business_lines AS (
    SELECT * FROM typed_business_lines WHERE json_valid AND business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY arrived_at DESC, line_id DESC) = 1
),
merged_businesses AS (
    SELECT {", ".join(f"CASE WHEN l.business_id IS NOT NULL THEN l.{c} ELSE t.{c} END AS {c}" for c in BUSINESS_FIELDS)}
    FROM stg_businesses t LEFT JOIN latest_business_lines l ON t.business_id = l.business_id
    UNION ALL
    SELECT {_BUSINESS_COLS} FROM latest_business_lines l
    WHERE NOT EXISTS (SELECT 1 FROM stg_businesses t WHERE t.business_id = l.business_id)
)
"""

_FEEDS_CTES = (STAGING_CTES_SQL.rstrip() + ",\n" + _strip_with(PARSED_REVIEW_LINES_CTE_SQL)
               + ",\n" + _strip_with(PARSED_BUSINESS_LINES_CTE_SQL))

REVIEW_UPSERT_SQL = _FEEDS_CTES + _MERGED_REVIEWS_CTE + "SELECT * FROM merged_reviews"

BUSINESS_UPSERT_SQL = _FEEDS_CTES + _MERGED_BUSINESSES_CTE + "SELECT * FROM merged_businesses"

REVIEW_YEAR_PARTITION_REFRESH_SQL = _FEEDS_CTES + f"""
SELECT {_REVIEW_COLS} FROM stg_reviews WHERE review_year IS NULL OR review_year NOT IN (2024)
UNION ALL
SELECT {_REVIEW_COLS} FROM typed_review_lines WHERE json_valid AND review_year IN (2024)"""

REVIEWS_OF_YEAR_SQL = STAGING_CTES_SQL + "SELECT * FROM stg_reviews WHERE review_year = 2023"

REFRESH_MARTS_AFTER_DELIVERY_SQL = _FEEDS_CTES + _MERGED_REVIEWS_CTE + _MERGED_BUSINESSES_CTE + """,
delivered_stats AS (
    SELECT business_id, count(*) AS total_reviews, avg(stars) AS actual_avg_rating,
           count(DISTINCT user_id) AS unique_customers
    FROM merged_reviews WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(*) >= 10
),
delivered_ranking AS (
    SELECT b.business_id, b.name, b.city, b.state,
           coalesce(CAST(round(CAST(s.actual_avg_rating AS DECIMAL(38, 10)), 2) AS DOUBLE), 0.0) AS avg_rating,
           s.total_reviews, s.unique_customers, s.actual_avg_rating
    FROM (SELECT DISTINCT business_id, name, city, state FROM merged_businesses) b
    JOIN delivered_stats s ON b.business_id = s.business_id
)
SELECT business_id, name, city, state, avg_rating, total_reviews, unique_customers,
       actual_avg_rating,
       CASE WHEN avg_rating >= 4.5 THEN 'Elite' WHEN avg_rating >= 4.0 THEN 'Excellent'
            WHEN avg_rating >= 3.5 THEN 'Good' WHEN avg_rating >= 3.0 THEN 'Average'
            ELSE 'Below Average' END AS rating_category
FROM delivered_ranking ORDER BY avg_rating DESC, total_reviews DESC, business_id"""

LAYERED_DIM_BUSINESS_SQL = _FEEDS_CTES + _MERGED_REVIEWS_CTE + _MERGED_BUSINESSES_CTE + """,
merged_metrics AS (
    SELECT business_id, count(*) AS total_reviews,
           CAST(round(CAST(avg(stars) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_rating
    FROM merged_reviews WHERE business_id IS NOT NULL GROUP BY business_id
)
SELECT b.business_id, b.name, b.address, b.city, b.state, b.postal_code, b.latitude, b.longitude,
       b.stars AS original_stars, b.review_count AS original_review_count, b.is_open, b.categories,
       m.total_reviews, m.avg_rating
FROM merged_businesses b LEFT JOIN merged_metrics m ON b.business_id = m.business_id"""

RANKING_CHANGES_SQL = REFRESH_MARTS_AFTER_DELIVERY_SQL.partition("SELECT business_id, name, city, state, avg_rating")[0].rstrip() + """,
old_stats AS (
    SELECT business_id, count(*) AS total_reviews, avg(stars) AS mean
    FROM stg_reviews WHERE business_id IS NOT NULL GROUP BY business_id HAVING count(*) >= 10
),
old_ranking AS (
    SELECT DISTINCT b.business_id, total_reviews,
           coalesce(CAST(round(CAST(mean AS DECIMAL(38, 10)), 2) AS DOUBLE), 0.0) AS avg_rating
    FROM stg_businesses b JOIN old_stats s ON b.business_id = s.business_id
),
rankings AS (
    SELECT business_id, o.avg_rating AS old_avg_rating, n.avg_rating AS new_avg_rating,
           o.total_reviews AS old_total_reviews, n.total_reviews AS new_total_reviews,
           CASE WHEN o.avg_rating >= 4.5 THEN 5 WHEN o.avg_rating >= 4 THEN 4 WHEN o.avg_rating >= 3.5 THEN 3
                WHEN o.avg_rating >= 3 THEN 2 WHEN o.avg_rating IS NOT NULL THEN 1 END AS o,
           CASE WHEN n.avg_rating >= 4.5 THEN 5 WHEN n.avg_rating >= 4 THEN 4 WHEN n.avg_rating >= 3.5 THEN 3
                WHEN n.avg_rating >= 3 THEN 2 WHEN n.avg_rating IS NOT NULL THEN 1 END AS n
    FROM old_ranking o FULL JOIN (SELECT DISTINCT business_id, avg_rating, total_reviews FROM delivered_ranking) n
         USING (business_id)
)
SELECT business_id,
       CASE WHEN o IS NULL THEN 'entered' WHEN n IS NULL THEN 'left' WHEN n > o THEN 'up' ELSE 'down' END AS change,
       old_avg_rating, new_avg_rating, old_total_reviews, new_total_reviews,
       ['Below Average', 'Average', 'Good', 'Excellent', 'Elite'][o] AS old_rating_category,
       ['Below Average', 'Average', 'Good', 'Excellent', 'Elite'][n] AS new_rating_category
FROM rankings WHERE o IS DISTINCT FROM n"""
