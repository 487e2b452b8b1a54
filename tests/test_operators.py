"""Small aggregates and checks on rows the tests build, NULLs and repeats included."""

from __future__ import annotations

from starmart.operators.aggregates import global_distinct_count, row_count, value_counts
from starmart.operators.quality import (
    accepted_range, accepted_values, check_unique, duplicate_keys, null_violations,
)

ROWS = [("a", 1.0), ("a", 1.0), ("b", 6.0), (None, 2.5), (None, None), ("", 0.0)]


def frame(spark):
    return spark.createDataFrame(ROWS, "k string, x double")


def test_row_count_with_label(spark):
    [row] = row_count(frame(spark), "things").collect()
    assert (row.relation, row.row_count) == ("things", 6)


def test_global_distinct_count_ignores_null(spark):
    [row] = global_distinct_count(frame(spark), "k").collect()
    assert (row.total, row.unique_count) == (6, 3)


def test_value_counts_keeps_null_as_a_value(spark):
    got = {r.k: r.n_records for r in value_counts(frame(spark), "k").collect()}
    assert got == {"a": 2, "b": 1, None: 2, "": 1}
    repeated = {r.k for r in value_counts(frame(spark), "k", min_count=2).collect()}
    assert repeated == {"a", None}


def test_key_checks(spark):
    df = frame(spark)
    assert {(r.unique_field, r.n_records) for r in duplicate_keys(df, "k").collect()} == {("a", 2)}
    assert null_violations(df, "k").count() == 2
    [unique] = check_unique(df, "k", "keys").collect()
    assert (unique.total, unique.unique_count, unique.status) == (6, 3, "FAIL")


def test_value_checks_let_null_pass(spark):
    df = frame(spark)
    outside_list = {(r.value_field, r.n_records) for r in accepted_values(df, "x", (1, 2, 3)).collect()}
    assert outside_list == {(6.0, 1), (2.5, 1), (0.0, 1)}
    outside_range = {r.value_field for r in accepted_range(df, "x", 1, 5).collect()}
    assert outside_range == {6.0, 0.0}
