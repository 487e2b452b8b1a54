"""Tables, views, sinks and the quality gates of a full warehouse refresh."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.quality import QualityGateError
from starmart.plans import ingest, marts, refresh, staging
from starmart.sources import sinks
from starmart.sources.catalog import Warehouse
from tests.compare import rows_of


def table_location(spark, name: str) -> str:
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location") \
        .collect()[0]
    return row.data_type.replace("file:", "")


def data_files(folder: str) -> list[str]:
    return [name for _, _, files in os.walk(folder) for name in files
            if name.endswith(".parquet") or name.endswith(".orc")]


def test_fact_is_spread_over_the_requested_files(spark, sf001):
    wh = Warehouse.isolated(spark)
    stg_r = jobs.staged(spark, sf001)[1]
    written = ingest.write_fact_table(wh, marts.fact_reviews(stg_r), files=16)
    assert written.rows_written == stg_r.count()
    files = data_files(table_location(spark, wh.transform("fact_reviews")))
    assert len(files) == 16 and all(".snappy." in name for name in files)


def test_raw_tables_are_orc_and_reviews_partitioned_by_year(spark, sf001):
    wh = Warehouse.isolated(spark)
    loaded = ingest.ingest_reviews(wh, jobs.raw_reviews(spark, sf001))
    location = table_location(spark, wh.raw("reviews"))
    folders = set(os.listdir(location))
    assert "review_year=__HIVE_DEFAULT_PARTITION__" in folders
    assert any(f.startswith("review_year=20") for f in folders)
    assert all(name.endswith(".orc") for name in data_files(location))
    assert len(loaded.preview) == 5
    assert loaded.table.columns[-1] == "review_year"


def test_staging_views_are_stored_views(spark, sf001):
    wh = Warehouse.isolated(spark)
    ingest.ingest_businesses(wh, jobs.raw_businesses(spark, sf001), preview_rows=0)
    ingest.ingest_reviews(wh, jobs.raw_reviews(spark, sf001), preview_rows=0)
    staging.create_staging_views(wh)
    kinds = {t.name: t.tableType for t in spark.catalog.listTables(wh.transform_db)}
    assert kinds == {"stg_businesses": "VIEW", "stg_reviews": "VIEW"}
    audit = {r.relation: (r.exists, r.row_count) for r in staging.staging_audit(wh).collect()}
    assert audit == {"stg_businesses": (True, jobs.raw_businesses(spark, sf001).count()),
                     "stg_reviews": (True, jobs.raw_reviews(spark, sf001).count())}


def test_parquet_export_reads_back_equal(spark, sf001, scratch_dir):
    stg_b, stg_r = jobs.staged(spark, sf001)
    top = marts.top_rated_businesses(stg_b, stg_r)
    sinks.export_parquet(top, f"{scratch_dir}/top")
    sinks.export_parquet(top, f"{scratch_dir}/top")  # a second export replaces the first
    back = spark.read.parquet(f"{scratch_dir}/top")
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in top.schema]
    assert rows_of(back.toPandas()) == rows_of(top.toPandas())


def test_refresh_twice_gives_same_tables_and_audit(spark, sf001):
    wh = Warehouse.isolated(spark)
    b, r = jobs.raw_businesses(spark, sf001), jobs.raw_reviews(spark, sf001)
    first = refresh.warehouse_refresh(wh, b, r, fact_files=4)
    snapshot = {name: rows_of(spark.table(name).toPandas())
                for _, _, name in refresh.layer_relations(wh)}
    second = refresh.warehouse_refresh(wh, b, r, fact_files=4)
    assert rows_of(first.gate.toPandas()) == rows_of(second.gate.toPandas())
    for _, _, name in refresh.layer_relations(wh):
        assert rows_of(spark.table(name).toPandas()) == snapshot[name]
    audit = {row.relation: row for row in refresh.layer_audit(wh).collect()}
    assert all(row.exists for row in audit.values())
    assert audit["fact_reviews"].row_count == r.count()
    assert {t.test_name for t in first.model_tests} >= {"unique_fact_reviews_review_id"}


def test_bad_input_fails_the_gate_and_keeps_old_marts(spark, sf001):
    wh = Warehouse.isolated(spark)
    b, r = jobs.raw_businesses(spark, sf001), jobs.raw_reviews(spark, sf001)
    refresh.warehouse_refresh(wh, b, r, fact_files=4)
    before = spark.table(wh.transform("dim_business")).count()
    with pytest.raises(QualityGateError) as failure:
        refresh.warehouse_refresh(wh, b, r.limit(0), fact_files=4)
    assert any(row["check_name"] == "stg_reviews_not_empty" and not row["passed"]
               for row in failure.value.report)
    assert spark.table(wh.transform("dim_business")).count() == before


def test_null_business_id_fails_the_gate(spark, sf001):
    wh = Warehouse.isolated(spark)
    b = jobs.raw_businesses(spark, sf001)
    with_null = b.unionByName(b.limit(1).withColumn("business_id", F.lit(None).cast("string")))
    with pytest.raises(QualityGateError):
        refresh.warehouse_refresh(wh, with_null, jobs.raw_reviews(spark, sf001), fact_files=4)


def test_approximate_distinct_counts_stay_within_five_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        stg_r = jobs.staged(spark, folder)[1]
        approx = {r.business_id: r.approx_unique_customers
                  for r in jobs.approx_unique_customers(spark, folder).collect()}
        exact = {r.business_id: r.unique_customers
                 for r in jobs.distinct_customers(spark, folder).collect()}
        assert approx.keys() == exact.keys()
        for key, value in exact.items():
            assert abs(approx[key] - value) <= 0.05 * value
        yearly = {r.review_year: r.approx_users for r in jobs.approx_distinct_reviewers(spark, folder).collect()}
        truth = {r.review_year: r.n for r in stg_r.groupBy("review_year")
                 .agg(F.count_distinct("user_id").alias("n")).collect()}
        assert yearly.keys() == truth.keys()
        assert all(abs(yearly[y] - truth[y]) <= 0.05 * truth[y] for y in truth)


def test_preview_rows_are_real_rows(spark, sf001):
    rows = jobs.preview_sample(spark, sf001).collect()
    assert len(rows) == 5
    source = {tuple(r) for r in jobs.staged(spark, sf001)[0]
              .select("business_id", "name", "city", "stars").collect()}
    assert all(tuple(r) in source for r in rows)


def test_table_from_query_rebuilds_with_ctes(spark, sf001):
    wh = Warehouse.isolated(spark)
    ingest.ingest_reviews(wh, jobs.raw_reviews(spark, sf001), preview_rows=0)
    sql = (f"WITH per_business AS (SELECT business_id, count(*) AS n FROM {wh.raw('reviews')} "
           f"GROUP BY business_id) SELECT * FROM per_business WHERE n >= 10")
    first = wh.table_from_query(wh.transform("busy_businesses"), sql).count()
    again = wh.table_from_query(wh.transform("busy_businesses"), sql)
    assert again.count() == first > 0
    expected = jobs.review_metrics(spark, sf001).where("total_reviews >= 10").count()
    assert first == expected


def test_reingest_replaces_every_partition_even_in_dynamic_mode(spark, sf001):
    wh = Warehouse.isolated(spark)
    raw = jobs.raw_reviews(spark, sf001)
    ingest.ingest_reviews(wh, raw, preview_rows=0)
    one_year = raw.where(F.col("date").startswith("2015-"))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        table = ingest.ingest_reviews(wh, one_year, preview_rows=0).table
        assert {r.review_year for r in table.select("review_year").distinct().collect()} == {2015}
        assert table.count() == one_year.count()
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")


def test_fact_without_the_spreading_shuffle_caps_file_rows(spark, sf001):
    wh = Warehouse.isolated(spark)
    stg_r = jobs.staged(spark, sf001)[1]
    written = ingest.write_fact_table(wh, marts.fact_reviews(stg_r), files=0,
                                      max_rows_per_file=500)
    assert written.rows_written == stg_r.count()
    location = table_location(spark, wh.transform("fact_reviews"))
    counts = [spark.read.parquet(os.path.join(location, name)).count()
              for name in data_files(location)]
    assert sum(counts) == stg_r.count() and max(counts) <= 500


def test_model_form_views_live_in_the_staging_database(spark, sf001):
    wh = Warehouse.isolated(spark)
    ingest.ingest_businesses(wh, jobs.raw_businesses(spark, sf001), preview_rows=0)
    ingest.ingest_reviews(wh, jobs.raw_reviews(spark, sf001), preview_rows=0)
    staging.create_renamed_business_view(wh)
    staging.create_review_model_view(wh)
    kinds = {t.name: t.tableType for t in spark.catalog.listTables(wh.staging_db)}
    assert kinds == {"stg_businesses_renamed": "VIEW", "stg_reviews_model": "VIEW"}
    assert "original_stars" in spark.table(wh.staging("stg_businesses_renamed")).columns


def test_failed_write_leaves_the_old_table(spark):
    wh = Warehouse.isolated(spark)
    name = wh.transform("dim_business")
    wh.write_table(spark.range(3), name)
    broken = spark.range(5).selectExpr("if(id = 4, raise_error('made to fail'), id) AS id")
    with pytest.raises(Exception, match="made to fail"):
        wh.write_table(broken, name)
    assert spark.table(name).count() == 3
    assert wh.write_table(spark.range(7), name).count() == 7
