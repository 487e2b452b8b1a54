"""Review dates in every accepted form parse to the UTC instant Python computes; others to NULL."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.functions.timestamps import parse_review_timestamp, utc_month, utc_year

instants = (st.datetimes(min_value=dt.datetime(2006, 1, 1), max_value=dt.datetime(2024, 12, 31),
                         allow_imaginary=False)
            .map(lambda d: d.replace(microsecond=d.microsecond // 1000 * 1000)))
offsets = st.integers(min_value=-14 * 60, max_value=14 * 60).map(lambda m: m - m % 15)


def iso_with_offset(local: dt.datetime, minutes: int) -> str:
    sign = "-" if minutes < 0 else "+"
    hours, mins = divmod(abs(minutes), 60)
    fraction = f".{local.microsecond // 1000:03d}" if local.microsecond else ""
    return f"{local:%Y-%m-%dT%H:%M:%S}{fraction}{sign}{hours:02d}:{mins:02d}"


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(instants, offsets), min_size=1, max_size=40))
def test_accepted_forms_parse_to_utc(spark, cases):
    rows, expected = [], []
    for local, minutes in cases:
        utc_of_offset = local - dt.timedelta(minutes=minutes)
        fraction = f".{local.microsecond // 1000:03d}" if local.microsecond else ""
        rows += [(f"{local:%Y-%m-%d}",), (f"{local:%Y-%m-%d %H:%M:%S}{fraction}",),
                 (iso_with_offset(local, minutes),)]
        expected += [dt.datetime(local.year, local.month, local.day), local, utc_of_offset]
    df = spark.createDataFrame(rows, "date string")
    ts = parse_review_timestamp(F.col("date"))
    got = df.select(ts.alias("t"), utc_year(ts).alias("y"), utc_month(ts).alias("m")).collect()
    assert [r.t for r in got] == expected
    assert [(r.y, r.m) for r in got] == [(e.year, e.month) for e in expected]


def test_other_text_gives_null(spark):
    # Made-up malformed dates.
    bad = ["2019", "2019-03", "03/04/2019", "2019-02-30", "2019-03-04T10:11:12", " 2019-03-04",
           "2019-03-04 25:00:00", "nope", "", None, "2019-03-04 10:11", "2019-13-01"]
    df = spark.createDataFrame([(b,) for b in bad], "date string")
    assert [r.t for r in df.select(parse_review_timestamp(F.col("date")).alias("t")).collect()] \
        == [None] * len(bad)
