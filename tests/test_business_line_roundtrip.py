"""Round trip: business records written as JSON lines parse back to the typed twelve columns."""

from __future__ import annotations

import datetime as dt
import json
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.schemas import LINE_FEED_SCHEMA
from starmart.sources import lines

ids = st.text(alphabet="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-",
              min_size=1, max_size=22)
texts = st.none() | st.text(max_size=40)
coordinates = st.none() | st.floats(min_value=-180, max_value=180, allow_nan=False)
counts = st.none() | st.integers(min_value=0, max_value=10_000) | st.just("many")
flags = st.none() | st.booleans() | st.sampled_from([0, 1])

records = st.fixed_dictionaries({
    "business_id": ids, "name": texts, "address": texts, "city": texts, "state": texts,
    "postal_code": st.none() | st.from_regex(r"[0-9]{5}", fullmatch=True) | st.just(""),
    "latitude": coordinates, "longitude": coordinates,
    "stars": st.none() | st.integers(min_value=2, max_value=10).map(lambda n: n / 2),
    "review_count": counts, "is_open": flags, "categories": texts,
    "quote_numbers": st.booleans(), "drop_categories": st.booleans(),
})


def as_float32(value):
    return None if value is None else struct.unpack("f", struct.pack("f", value))[0]


def expected_int(value):
    if value is None or value == "many":
        return None
    return int(value)  # booleans give 1 and 0


def to_line(record) -> str:
    """One JSON object; numbers optionally quoted, categories optionally missing."""
    out = {k: record[k] for k in ("business_id", "name", "address", "city", "state",
                                  "postal_code", "is_open")}
    for key in ("latitude", "longitude", "stars", "review_count"):
        value = record[key]
        quote = record["quote_numbers"] and isinstance(value, (int, float))
        out[key] = repr(value) if quote else value
    if not record["drop_categories"]:
        out["categories"] = record["categories"]
    out["attributes"] = {"wifi": "free"}  # a nested field the parser drops
    return json.dumps(out)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records, min_size=1, max_size=30))
def test_business_lines_round_trip(spark, batch):
    t0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame(
        [(i, "businesses/2024-07-01/part-000-0.json", t0, to_line(r)) for i, r in enumerate(batch)],
        LINE_FEED_SCHEMA)
    parsed = {row.line_id: row for row in lines.parse_business_lines(feed).collect()}
    assert len(parsed) == len(batch)
    for i, record in enumerate(batch):
        row = parsed[i]
        for key in ("business_id", "name", "address", "city", "state", "postal_code"):
            assert getattr(row, key) == record[key]
        assert row.categories == (None if record["drop_categories"] else record["categories"])
        for key in ("latitude", "longitude", "stars"):
            assert getattr(row, key) == as_float32(record[key])
        assert row.review_count == expected_int(record["review_count"])
        assert row.is_open == expected_int(record["is_open"])
