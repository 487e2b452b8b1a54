"""A landing folder is loaded once, in any number of runs, and every bad line is traced to its place."""

from __future__ import annotations

import os

import pytest

from starmart.streaming import load_landing_folder, quarantined_lines
from tests.compare import rows_of

GOOD = '{"review_id":"r%d","stars":4,"date":"2024-01-02","text":"a b"}'
FILES = {
    "reviews/2024-07-01/part-000-1.json": "\n".join([GOOD % 1, "", "{broken", GOOD % 2, " ", GOOD % 3 + "\r", "[1]"]) + "\n",
    "reviews/2024-07-02/part 000+é.json": '\n{"review_id":"r4"} {"review_id":"r5"}\n' + GOOD % 6,
    "businesses/2024-07-01/part-000-1.json": '{"business_id":"b1","is_open":true}\nnull\n',
    "reviews/2024-07-03/large.json": "".join((GOOD % n if n % 7 else f"bad {n}") + "\n" for n in range(1, 2001)),
}
BAD = ([("reviews", "reviews/2024-07-01/part-000-1.json", n, line) for n, line in ((2, ""), (3, "{broken"), (5, " "), (7, "[1]"))]
       + [("businesses", "businesses/2024-07-01/part-000-1.json", 2, "null")]
       + [("reviews", "reviews/2024-07-03/large.json", n, f"bad {n}") for n in range(7, 2001, 7)])


def put(folder: str, names) -> None:
    for name in names:
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(FILES[name])


@pytest.fixture
def small_blocks(spark):
    """Large files are read by several tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("runs", [1, 2])
def test_files_are_loaded_once(spark, scratch_dir, small_blocks, runs):
    folder, store = f"{scratch_dir}/landing", f"{scratch_dir}/tables"
    names = [name for name in FILES if "+" not in name]
    for part in ([names] if runs == 1 else [names[1:], names[:1]]):
        put(folder, part)
        for _ in range(2):  # a second run finds nothing new
            load_landing_folder(spark, folder, store, f"{scratch_dir}/progress", files_per_batch=2)
    assert sorted(tuple(row) for row in quarantined_lines(spark, store).collect()) == sorted(BAD)
    reviews = spark.read.parquet(f"{store}/reviews")
    assert reviews.count() == 3 + 2000 - 285
    places = {r["source_file"][-12:]: r["line_number"] for r in reviews.where("review_id = 'r3'").collect()}
    assert places == {"rt-000-1.json"[-12:]: 6, "3/large.json": 3}
    assert rows_of(spark.read.parquet(f"{store}/businesses").select("business_id", "is_open", "line_number").toPandas()) == [("b1", "1", "1")]


def test_names_with_odd_letters(spark, scratch_dir):
    name = "reviews/2024-07-02/part 000+é.json"
    put(f"{scratch_dir}/landing", [name])
    load_landing_folder(spark, f"{scratch_dir}/landing", f"{scratch_dir}/tables", f"{scratch_dir}/progress")
    assert [tuple(row) for row in quarantined_lines(spark, f"{scratch_dir}/tables").orderBy("line_number").collect()] == [
        ("reviews", name, 1, ""), ("reviews", name, 2, '{"review_id":"r4"} {"review_id":"r5"}')]
