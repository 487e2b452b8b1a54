"""Latest-per-key and keyed upsert agree with a brute-force Python merge on random rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.operators.merge import latest_per_key, upsert
from starmart.schemas import REVIEW_FIELDS
from starmart.streaming.review_stream import STAMP_COLUMNS, WINNER_SCHEMA, merge_if_newer

keys = st.none() | st.sampled_from(["a", "b", "c", "d", "e"])
values = st.integers(min_value=0, max_value=9)
targets = st.lists(st.tuples(keys, values), max_size=25)
deliveries = st.lists(st.tuples(st.sampled_from(["a", "b", "c", "f", "g"]) | st.none(),
                                st.integers(min_value=0, max_value=5), values),
                      max_size=25)


def brute_force(target, delivery):
    """The merge rules, row by row: the latest line per key wins, replaces all copies, else is added."""
    latest = {}
    for line_id, (key, arrived, value) in enumerate(delivery):
        if key is None:
            continue
        stamp = (arrived, line_id)
        if key not in latest or stamp > latest[key][0]:
            latest[key] = (stamp, value)
    merged = [(k, latest[k][1]) if k in latest else (k, v) for k, v in target]
    present = {k for k, _ in target}
    merged += [(k, latest[k][1]) for k in latest if k not in present]
    return Counter(merged)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(targets, deliveries)
def test_upsert_matches_brute_force(spark, target, delivery):
    target_df = spark.createDataFrame(target, "k string, v int")
    lines = spark.createDataFrame(
        [(key, arrived, line_id, value) for line_id, (key, arrived, value) in enumerate(delivery)],
        "k string, arrived int, line_id int, v int")
    latest = latest_per_key(lines, "k", ("arrived", "line_id"), ("k", "v"))
    merged = upsert(target_df, latest, "k", ("k", "v"))
    got = Counter((row.k, row.v) for row in merged.collect())
    assert got == brute_force(target, delivery)


def _winner_rows(spark, rows):
    """Delivered review rows of (line_id, (review_id, arrival hour, stars))."""
    base = dt.datetime(2024, 7, 1)
    return spark.createDataFrame(
        [(key, None, "b", float(value), None, None, None, None, None, None,
          base + dt.timedelta(hours=arrived), line_id)
         for line_id, (key, arrived, value) in rows], WINNER_SCHEMA)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(deliveries.filter(lambda d: any(k is not None for k, _, _ in d)),
       st.integers(min_value=1, max_value=4))
def test_merging_batches_in_order_equals_one_latest_per_key(spark, delivery, splits):
    rows = [(line_id, row) for line_id, row in enumerate(delivery) if row[0] is not None]
    size = max(1, len(rows) // splits)
    current = spark.createDataFrame([], WINNER_SCHEMA)
    for start in range(0, len(rows), size):
        batch = _winner_rows(spark, rows[start:start + size])
        winners = latest_per_key(batch, "review_id", STAMP_COLUMNS,
                                 list(REVIEW_FIELDS) + list(STAMP_COLUMNS))
        # Materialise each small snapshot, as the stream does between micro-batches.
        current = spark.createDataFrame(merge_if_newer(current, winners).collect(), WINNER_SCHEMA)
    got = {row.review_id: row.stars for row in current.collect()}
    expected = {}
    for line_id, (key, arrived, value) in rows:
        if key not in expected or (arrived, line_id) > expected[key][0]:
            expected[key] = ((arrived, line_id), float(value))
    assert got == {k: v for k, (_, v) in expected.items()}
