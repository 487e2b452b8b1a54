"""Separate jobs on one stored warehouse, table versions, and checks seen during a write."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.quality import MART_GATE, observed_report, observed_while_writing
from starmart.plans import ingest, marts, refresh
from starmart.sources.catalog import Warehouse
from tests.compare import rows_of
from tests.test_cli import run_cli


def stored_rows(spark, root: str) -> dict:
    """All relations of a warehouse, found by its root alone."""
    wh = Warehouse(spark, root)
    wh.reattach()
    try:
        return {name: rows_of(spark.table(name).toPandas()) for _, _, name in refresh.layer_relations(wh)}
    finally:
        wh.detach()


def test_five_applications_share_a_warehouse(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/wh"

    def run(job, *args):
        done = run_cli("layer", job, "--warehouse", root, *args, cwd=scratch_dir)
        assert done.returncode == 0, done.stderr[-2000:]
        return done.stdout

    run("ingest", "--exports", sf0001)
    run("staging")
    run("delivery", "--feeds", sf0001)
    assert "fact_reviews_not_empty" in run("marts", "--fact-files", "2")
    report = run("check")
    assert "dim_business_null_business_id" in report and "unique_fact_reviews_review_id" in report
    first = stored_rows(spark, root)
    businesses, reviews = jobs.business_upsert(spark, sf0001), jobs.review_upsert(spark, sf0001)
    assert first["raw.businesses"] == first["transform.stg_businesses"] == rows_of(businesses.toPandas())
    assert first["raw.reviews"] == first["transform.fact_reviews"] == rows_of(reviews.toPandas())
    assert first["transform.dim_business"] == rows_of(marts.dim_business(businesses, reviews).toPandas())
    assert first["analytics.top_rated_businesses"] == rows_of(marts.top_rated_businesses(businesses, reviews).toPandas())
    wh = Warehouse(spark, root)
    refresh.delivery_job(wh, jobs.business_line_feed(spark, sf0001), jobs.review_line_feed(spark, sf0001))
    refresh.marts_job(wh, fact_files=2)
    wh.detach()
    assert stored_rows(spark, root) == first
    assert first["transform.dim_business"] == rows_of(jobs.layered_warehouse_run(spark, sf0001).toPandas())


@pytest.mark.parametrize("partition_by", [None, ("review_year",)])
def test_a_write_that_stops_leaves_the_old_version(spark, scratch_dir, partition_by):
    wh = Warehouse.isolated(spark, scratch_dir)
    name = wh.raw("reviews")
    rows = spark.range(4).withColumn("review_year", (F.col("id") % 2 + 2020).cast("int"))
    wh.write_table(rows, name, "orc", partition_by=partition_by)
    reader = spark.table(name)
    with pytest.raises(Exception, match="made to fail"):
        wh.write_table(rows.withColumn("id", F.expr("if(id = 3, raise_error('made to fail'), id)")), name, "orc", partition_by=partition_by)
    assert spark.table(name).count() == 4
    wh.write_table(spark.table(name).where("id > 0"), name, "orc", partition_by=partition_by)
    assert spark.table(name).count() == 3 
    # A reader that began before the swap sees the old rows, or all new ones, never some of both.
    assert reader.count() == (3 if partition_by else 4)
    wh.detach()
    again = Warehouse(spark, wh.root, wh.raw_db, wh.transform_db, wh.analytics_db, wh.staging_db)
    if partition_by:
        assert again.reattach() == [name] and spark.table(name).count() == 3
    assert len(again.superseded()) == 1


def test_year_emptied_by_a_refresh_stays_empty_for_later_applications(spark, sf0001, scratch_dir):
    from starmart.plans import deliveries
    wh = Warehouse.isolated(spark, scratch_dir)
    ingest.ingest_reviews(wh, jobs.raw_reviews(spark, sf0001), preview_rows=0)
    kept = deliveries.refresh_review_years(wh, jobs.review_line_feed(spark, sf0001).where("false"), years=(2020, 2021)).count()
    assert 0 < kept < jobs.raw_reviews(spark, sf0001).count()
    wh.detach()
    wh.reattach()
    assert spark.table(wh.raw("reviews")).count() == kept


def test_gate_values_come_from_the_write(spark, sf0001, monkeypatch):
    wh = Warehouse.isolated(spark)
    stg_b, stg_r = jobs.staged(spark, sf0001)
    write = Warehouse.write_table

    def unreadable(self, *args, **options):
        write(self, *args, **options)
        return self.spark.range(1).select(F.raise_error(F.lit("the written table was read again")))

    monkeypatch.setattr(Warehouse, "write_table", unreadable)
    fact = ingest.write_fact_table(wh, marts.fact_reviews(stg_r), files=3)
    with_null = stg_b.withColumn("business_id", F.when(F.col("stars") > 4, F.col("business_id")))
    dim, seen = observed_while_writing(marts.dim_business(with_null, stg_r), "dim_business", MART_GATE)
    wh.write_table(dim, wh.transform("dim_business"))
    assert fact.rows_written == stg_r.count()
    report = {r["check_name"]: (r["observed"], r["passed"])
              for r in observed_report(spark, {"dim_business": seen, "fact_reviews": fact.seen}, MART_GATE).collect()}
    nulls = with_null.where("business_id is null").count()
    assert report == {"dim_business_not_empty": (stg_b.count(), True), "fact_reviews_not_empty": (stg_r.count(), True),
                      "dim_business_null_business_id": (nulls, nulls == 0)}


def test_nothing_written_fails_the_gate(spark, sf0001):
    wh = Warehouse.isolated(spark)
    fact = ingest.write_fact_table(wh, marts.fact_reviews(jobs.staged(spark, sf0001)[1].where("false")), files=2)
    report = observed_report(spark, {"fact_reviews": fact.seen}, MART_GATE[1:2]).collect()
    assert [(r["observed"], r["passed"]) for r in report] == [(0, False)]
