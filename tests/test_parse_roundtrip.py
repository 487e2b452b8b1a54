"""Round trip: typed review records written as JSON lines parse back to the same values."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.schemas import LINE_FEED_SCHEMA
from starmart.sources import lines

ids = st.text(alphabet="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_-",
              min_size=1, max_size=22)
texts = st.text(max_size=60)  # any Unicode, including quotes, backslashes and line breaks
halves = st.integers(min_value=-2, max_value=12).map(lambda n: n / 2)
votes = st.integers(min_value=-(2**31), max_value=2**31 - 1)
moments = st.datetimes(min_value=dt.datetime(2006, 1, 1), max_value=dt.datetime(2024, 12, 31),
                       allow_imaginary=False).map(lambda d: d.replace(microsecond=0))

records = st.fixed_dictionaries({
    "review_id": ids, "user_id": st.none() | ids, "business_id": ids,
    "stars": st.none() | halves, "useful": st.none() | votes, "funny": votes, "cool": votes,
    "text": st.none() | texts, "date": moments,
    "as_strings": st.booleans(), "ascii": st.booleans(),
})


def to_line(record) -> str:
    """One JSON object; numbers optionally quoted, non-ASCII optionally escaped."""
    out = {}
    for key in ("review_id", "user_id", "business_id", "text"):
        out[key] = record[key]
    for key in ("stars", "useful", "funny", "cool"):
        value = record[key]
        out[key] = str(value) if (record["as_strings"] and value is not None) else value
    out["date"] = record["date"].strftime("%Y-%m-%d %H:%M:%S")
    return json.dumps(out, ensure_ascii=record["ascii"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records, min_size=1, max_size=30))
def test_review_lines_round_trip(spark, batch):
    t0 = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame(
        [(i, "reviews/2024-07-01/part-000-0.json", t0, to_line(r)) for i, r in enumerate(batch)],
        LINE_FEED_SCHEMA)
    parsed = {row.line_id: row for row in lines.parse_review_lines(feed).collect()}
    assert len(parsed) == len(batch)
    for i, record in enumerate(batch):
        row = parsed[i]
        assert (row.review_id, row.user_id, row.business_id) == (
            record["review_id"], record["user_id"], record["business_id"])
        assert row.text == record["text"]
        assert row.stars == record["stars"]
        assert (row.useful, row.funny, row.cool) == (record["useful"], record["funny"],
                                                     record["cool"])
        assert row.review_date == record["date"]
        assert row.review_year == record["date"].year
