"""The full warehouse refresh: ingest, stage, check, build marts, test, gate.

``warehouse_refresh`` does the whole flow in one Spark application; the five ``_job`` functions do it,
with delivered changes, as applications of their own that share nothing but the stored warehouse. Inputs are checked on the staging views before any
mart is replaced, so bad input leaves the existing marts in place; the written marts are then
checked again and a failed gate raises with its report attached. Running it twice on the same
input gives the same tables and report, since every write is a full replacement.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmart.operators.quality import (
    MART_GATE, STAGING_GATE, QualityGateError, check_report, observed_report, observed_while_writing, quality_gate,
    relation_audit,
)
from starmart.plans.checks import mart_gate_report, model_test_suite
from starmart.plans.deliveries import apply_business_delivery, apply_review_delivery
from starmart.plans.ingest import FACT_FILES, Loaded, ingest_businesses, ingest_reviews, write_fact_table
from starmart.plans.marts import (
    business_review_stats, dim_business, fact_reviews, fact_reviews_calendar, top_rated_businesses,
)
from starmart.plans.staging import create_staging_views
from starmart.sources.catalog import Warehouse

log = logging.getLogger(__name__)


@dataclass
class Marts:
    dim_business: DataFrame
    fact_reviews: DataFrame
    top_rated_businesses: DataFrame
    fact_rows_written: int
    gate: DataFrame          # the mart gate report, seen while the marts were written


def build_marts(wh: Warehouse, fact_files: int = FACT_FILES, fill_missing: bool = False,
                calendar: bool = True) -> Marts:
    """Write dim_business and fact_reviews (with calendar columns, or plain) to the transform database
    and top_rated_businesses, in ranking order, to the analytics database.

    The per-business review figures are aggregated once and stored (one row per business);
    the dimension and the ranking both read them, so the reviews are aggregated in one pass.
    """
    spark = wh.spark
    stg_b = spark.table(wh.transform("stg_businesses"))
    stg_r = spark.table(wh.transform("stg_reviews"))
    wh.ensure_database(wh.analytics_db)
    stats = wh.write_table(business_review_stats(stg_r), wh.transform("business_review_stats"))
    dim, dim_seen = observed_while_writing(dim_business(stg_b, fill_missing=fill_missing, stats=stats),
                                           "dim_business", MART_GATE)
    dim = wh.write_table(dim, wh.transform("dim_business"))
    fact = write_fact_table(wh, (fact_reviews_calendar if calendar else fact_reviews)(stg_r), files=fact_files)
    top = wh.write_table(top_rated_businesses(stg_b, stats=stats),
                         wh.analytics("top_rated_businesses"))
    gate = observed_report(spark, {"dim_business": dim_seen, "fact_reviews": fact.seen}, MART_GATE)
    return Marts(dim, fact.table, top, fact.rows_written, gate)


def layer_relations(wh: Warehouse):
    """(layer, relation, catalog name) of every relation the refresh maintains."""
    return [
        ("raw", "businesses", wh.raw("businesses")),
        ("raw", "reviews", wh.raw("reviews")),
        ("staging", "stg_businesses", wh.transform("stg_businesses")),
        ("staging", "stg_reviews", wh.transform("stg_reviews")),
        ("mart", "dim_business", wh.transform("dim_business")),
        ("mart", "fact_reviews", wh.transform("fact_reviews")),
        ("mart", "top_rated_businesses", wh.analytics("top_rated_businesses")),
    ]


def layer_audit(wh: Warehouse) -> DataFrame:
    """Whether each raw, staging and mart relation exists, and its row count."""
    return relation_audit(wh.spark, layer_relations(wh))


@dataclass
class RefreshResult:
    gate: DataFrame          # the mart gate report over the written marts
    model_tests: list        # collected rows of the eight data tests
    staging_audit: list      # collected rows of the staging audit
    previews: dict


def warehouse_refresh(wh: Warehouse, raw_businesses: DataFrame, raw_reviews: DataFrame,
                      fact_files: int = FACT_FILES) -> RefreshResult:
    """Ingest both exports, stage them, build every mart, test and gate them."""
    spark = wh.spark
    businesses: Loaded = ingest_businesses(wh, raw_businesses)
    reviews: Loaded = ingest_reviews(wh, raw_reviews)

    create_staging_views(wh)
    audit = relation_audit(spark, layer_relations(wh)[2:4]).collect()
    missing = [r["relation"] for r in audit if not r["exists"]]
    if missing:
        raise QualityGateError(f"staging views missing: {', '.join(missing)}", audit)

    stg_b = spark.table(wh.transform("stg_businesses"))
    stg_r = spark.table(wh.transform("stg_reviews"))
    quality_gate(check_report({"stg_businesses": stg_b, "stg_reviews": stg_r}, STAGING_GATE),
                 "staging gate")

    marts = build_marts(wh, fact_files=fact_files)
    tests = model_test_suite(stg_b, stg_r, marts.dim_business, marts.fact_reviews).collect()
    for row in tests:
        if row["status"] != "PASS":
            log.warning("data test %s failed with %s failures", row["test_name"], row["failures"])

    quality_gate(marts.gate, "transform quality gate")
    return RefreshResult(marts.gate, tests, audit,
                         {"businesses": businesses.preview, "reviews": reviews.preview})


# -- the same work as separate applications --------------------------------------------------------
# Each job attaches what earlier ones stored under the warehouse root; it knows nothing else of them.

def ingest_job(wh: Warehouse, businesses: DataFrame, reviews: DataFrame) -> None:
    """Load both bulk exports into the raw tables."""
    wh.reattach()
    ingest_businesses(wh, businesses, preview_rows=0)
    ingest_reviews(wh, reviews, preview_rows=0)


def staging_job(wh: Warehouse) -> None:
    """Store the staging views over the raw tables."""
    wh.reattach()
    create_staging_views(wh)


def delivery_job(wh: Warehouse, business_lines: DataFrame, review_lines: DataFrame) -> None:
    """Merge delivered lines into the raw tables. The staging views show the merged rows from then on."""
    wh.reattach()
    apply_business_delivery(wh, business_lines)
    apply_review_delivery(wh, review_lines)


def marts_job(wh: Warehouse, fact_files: int = FACT_FILES) -> DataFrame:
    """Build all marts from the staging views; returns the gate report seen while they were written."""
    wh.reattach()
    return build_marts(wh, fact_files=fact_files, calendar=False).gate


def check_job(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The gate report and the eight data tests over the stored relations; a failed gate raises."""
    wh.reattach()
    stg_b, stg_r, dim, fact = (wh.spark.table(wh.transform(name))
                               for name in ("stg_businesses", "stg_reviews", "dim_business", "fact_reviews"))
    gate = mart_gate_report(dim, fact)
    quality_gate(gate, "transform quality gate")
    return gate, model_test_suite(stg_b, stg_r, dim, fact)
