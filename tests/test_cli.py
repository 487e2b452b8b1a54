"""The command line runs a job and the full refresh in a fresh Spark application."""

from __future__ import annotations

import os
import subprocess
import sys

from starmart import jobs
from starmart.plans.ingest import ingest_reviews
from starmart.sources.catalog import Warehouse
from tests.compare import rows_of

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args, cwd):
    env = dict(os.environ, PYTHONPATH=REPO, PYSPARK_SUBMIT_ARGS="--conf spark.sql.shuffle.partitions=4 pyspark-shell")
    return subprocess.run([sys.executable, "-m", "starmart", *args], cwd=cwd, env=env,
                          capture_output=True, text=True, timeout=600)


def test_run_writes_job_output(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/ranking"
    done = run_cli("run", "top_rated_businesses_plan", sf0001, "--output", out, cwd=scratch_dir)
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(out).count() > 0


def test_refresh_from_json_lines_exports(spark, sf0001, scratch_dir):
    exports = f"{scratch_dir}/exports"
    jobs.raw_businesses(spark, sf0001).write.json(f"{exports}/businesses.json")
    jobs.raw_reviews(spark, sf0001).write.json(f"{exports}/reviews.json")
    done = run_cli("refresh", "--exports", exports, "--exports-format", "json",
                   "--warehouse", f"{scratch_dir}/wh", "--fact-files", "2", cwd=scratch_dir)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "dim_business_not_empty" in done.stdout
    from_json = ingest_reviews(Warehouse.isolated(spark), jobs.raw_reviews(spark, exports, "json"),
                               preview_rows=0).table
    from_parquet = jobs.staged(spark, sf0001)[1]
    assert from_json.count() == from_parquet.count()
    assert from_json.exceptAll(from_parquet.select(*from_json.columns)).count() == 0


def test_refresh_twice_in_separate_sessions_on_one_warehouse(sf0001, scratch_dir):
    args = ("refresh", "--exports", sf0001, "--warehouse", f"{scratch_dir}/wh", "--fact-files", "3")
    first = run_cli(*args, cwd=scratch_dir)
    second = run_cli(*args, cwd=scratch_dir)
    assert first.returncode == 0, first.stderr[-2000:]
    assert second.returncode == 0, second.stderr[-2000:]
    assert "dim_business_not_empty" in first.stdout and "fact_reviews_not_empty" in first.stdout
    gate = [line for line in first.stdout.splitlines() if "|" in line]
    assert gate and gate == [line for line in second.stdout.splitlines() if "|" in line]


def test_later_sessions_deliver_to_a_warehouse_and_rebuild_its_marts(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/wh"
    for args in (("refresh", "--exports", sf0001), ("marts", "--feeds", sf0001), ("marts",)):
        done = run_cli(*args, "--warehouse", root, "--fact-files", "2", cwd=scratch_dir)
        assert done.returncode == 0, done.stderr[-2000:]
        assert "fact_reviews_not_empty" in done.stdout
    expected = jobs.refresh_marts_after_delivery(spark, sf0001)
    wh = Warehouse(spark, root)
    wh.reattach()
    got = spark.table(wh.analytics("top_rated_businesses")).select(*expected.columns)
    assert rows_of(got.toPandas()) == rows_of(expected.toPandas())
    reviews = spark.table(wh.raw("reviews"))
    assert reviews.count() == jobs.review_upsert(spark, sf0001).count()
    # The first delivery left the versions of the refresh behind, and the last run those of the first delivery.
    listed = run_cli("superseded", "--warehouse", root, cwd=scratch_dir).stdout.split()
    assert sorted(listed) == sorted(wh.superseded()) and len(listed) == 2 + 2 * 4
    wh.detach()
