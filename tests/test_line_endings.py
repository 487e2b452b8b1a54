"""Text that goes on after the value it should hold: line breaks after dates, brackets after objects."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.functions.json_lines import parse_json_object
from starmart.functions.timestamps import parse_review_timestamp
from starmart.operators.aggregates import approx_distinct_customers


@pytest.mark.parametrize("line, expected", [
    ('{"a":"x"}', True), (' {"a":"x"} ', True), ('{"a":"x"}]}', False), ('{"a":"x"}],[{"a":"y"}', False),
    ('{"a":"x"},{"a":"y"}', False), ('{"a":"x"}}', False), ("", False), ("{}", True)])
def test_only_one_whole_object_is_a_record(spark, line, expected):
    record, valid = parse_json_object(F.col("line"), ["a"])
    row = spark.createDataFrame([(line,)], "line string").select(record.alias("record"), valid.alias("valid")).first()
    assert row["valid"] is expected and (row["record"] is not None) is expected
    assert row["record"] is None or row["record"].asDict().keys() == {"a"}


def test_dates_may_not_end_in_a_line_break(spark):
    rows = [("2020-01-02\n",), ("2020-01-02 03:04:05\n",), ("2020-01-02T03:04:05Z\n",), ("2020-01-02",)]
    found = spark.createDataFrame(rows, "t string").select(parse_review_timestamp(F.col("t")).alias("t")).collect()
    assert [row["t"] is None for row in found] == [True, True, True, False]


def test_approximate_counts_of_small_groups(spark):
    reviews = spark.range(5_000).select(F.explode(F.sequence(F.lit(0), F.col("id") % 40)).alias("n"), "id").select(
        F.col("id").cast("string").alias("business_id"), F.concat_ws("-", "id", "n").alias("user_id"))
    counted = approx_distinct_customers(reviews)
    assert counted.where("abs(approx_unique_customers - total_reviews) > 0.05 * total_reviews").count() == 0
