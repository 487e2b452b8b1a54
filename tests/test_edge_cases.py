"""Boundary cases of the ranking, the dimension, ingest casts and line parsing, on built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from starmart.plans import marts
from starmart.schemas import BUSINESS_COLUMNS, LINE_FEED_SCHEMA, REVIEW_COLUMNS, struct_of
from starmart.sources import exports, lines

BUSINESS_SCHEMA = struct_of(BUSINESS_COLUMNS)
REVIEW_SCHEMA = struct_of(REVIEW_COLUMNS)
WHEN = dt.datetime(2020, 5, 1, 12, 0, 0)


def business(bid, name="Shop", city="Town", state="ST"):
    return (bid, name, "1 Main St", city, state, "01234", 1.0, 2.0, 4.0, 10, 1, "Food")


def reviews_of(bid, counts, user=None):
    """Reviews of one business: ``counts`` maps a star value to how many reviews carry it."""
    rows = []
    for stars, n in counts:
        for i in range(n):
            rows.append((f"{bid}-{stars}-{i}", user or f"u{bid}{i}", bid, stars, 0, 0, 0, "ok",
                         WHEN, 2020))
    return rows


@pytest.fixture(scope="module")
def ranking_inputs(spark):
    businesses = [business(b) for b in ("roundup", "elite", "more", "tie_a", "tie_b", "good",
                                        "average", "half", "nine", "none", "allnull")]
    businesses.append(business("elite"))  # a repeated business row
    reviews = (reviews_of("roundup", [(5.0, 50), (4.0, 51)]) + reviews_of("elite", [(5.0, 5), (4.0, 5)])
               + reviews_of("more", [(4.0, 12)]) + reviews_of("tie_a", [(4.0, 10)])
               + reviews_of("tie_b", [(4.0, 10)]) + reviews_of("good", [(4.0, 5), (3.0, 5)])
               + reviews_of("average", [(3.0, 10)]) + reviews_of("half", [(2.0, 1), (1.0, 39)])
               + reviews_of("nine", [(5.0, 9)]) + reviews_of("allnull", [(None, 10)])
               + reviews_of("orphan", [(5.0, 12)]) + reviews_of(None, [(5.0, 3)]))
    return (spark.createDataFrame(businesses, BUSINESS_SCHEMA),
            spark.createDataFrame(reviews, REVIEW_SCHEMA))


def test_ranking_order_tiers_and_rounding(ranking_inputs):
    stg_b, stg_r = ranking_inputs
    rows = marts.top_rated_businesses(stg_b, stg_r).collect()
    got = [(r.business_id, r.avg_rating, r.total_reviews, r.rating_category) for r in rows]
    assert got == [
        ("roundup", 4.5, 101, "Elite"),
        ("elite", 4.5, 10, "Elite"),
        ("more", 4.0, 12, "Excellent"),
        ("tie_a", 4.0, 10, "Excellent"),
        ("tie_b", 4.0, 10, "Excellent"),
        ("good", 3.5, 10, "Good"),
        ("average", 3.0, 10, "Average"),
        ("half", 1.03, 40, "Below Average"),
        ("allnull", 0.0, 10, "Below Average"),
    ]
    allnull = [r for r in rows if r.business_id == "allnull"][0]
    assert allnull.actual_avg_rating is None
    roundup = [r for r in rows if r.business_id == "roundup"][0]
    assert roundup.actual_avg_rating == pytest.approx(454 / 101)


def test_dimension_null_and_zero_filled(ranking_inputs):
    stg_b, stg_r = ranking_inputs
    dim = {r.business_id: r for r in marts.dim_business(stg_b, stg_r).collect()}
    assert dim["none"].total_reviews is None and dim["none"].avg_rating is None
    assert dim["allnull"].total_reviews == 10 and dim["allnull"].avg_rating is None
    assert dim["half"].avg_rating == 1.03
    rows = marts.dim_business(stg_b, stg_r).where(F.col("business_id") == "elite").count()
    assert rows == 2
    zero = {r.business_id: r for r in marts.dim_business(stg_b, stg_r, fill_missing=True).collect()}
    assert zero["none"].total_reviews == 0 and zero["none"].avg_rating == 0.0
    assert zero["allnull"].avg_rating == 0.0
    assert "orphan" not in dim


def test_unique_customers_counts_users_once_and_skips_null(spark):
    stg_b = spark.createDataFrame([business("b")], BUSINESS_SCHEMA)
    rows = [("r%d" % i, "same", "b", 4.0, 0, 0, 0, "t", WHEN, 2020) for i in range(6)]
    rows += [("n%d" % i, None, "b", 4.0, 0, 0, 0, "t", WHEN, 2020) for i in range(4)]
    rows += [("x", "other", "b", None, 0, 0, 0, "t", WHEN, 2020)]
    stg_r = spark.createDataFrame(rows, REVIEW_SCHEMA)
    [row] = marts.top_rated_businesses(stg_b, stg_r).collect()
    assert row.unique_customers == 2
    assert row.total_reviews == 11
    assert row.actual_avg_rating == 4.0


def test_json_export_ingest_edge_cases(spark, scratch_dir):
    # Made-up export lines, including deliberately broken ones.
    raw_lines = [
        '{"review_id":"a","stars":"4.5"}',
        '{"review_id":"b","stars":"abc"}',
        '{"review_id":"c","useful":3.7}',
        '{"review_id":"d","useful":3000000000}',
        '{"review_id":"e","date":"2019-03-04"}',
        '{"review_id":"f","date":"2019-12-31T23:30:00-02:00"}',
        '{"review_id":"g","date":"nope"}',
        '{"review_id":"h","extra":{"p":1}}',
        '{broken',
    ]
    path = f"{scratch_dir}/reviews.json"
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(raw_lines) + "\n")
    typed = exports.typed_reviews(exports.read_export(spark, path, kind="reviews"))
    rows = {r.review_id: r for r in typed.collect()}
    assert rows["a"].stars == 4.5
    assert rows["b"].stars is None
    assert rows["c"].useful == 3
    assert rows["d"].useful is None
    assert rows["e"].review_date == dt.datetime(2019, 3, 4) and rows["e"].review_year == 2019
    assert rows["f"].review_date == dt.datetime(2020, 1, 1, 1, 30) and rows["f"].review_year == 2020
    assert rows["g"].review_date is None and rows["g"].review_year is None
    assert "extra" not in typed.columns and len(typed.columns) == 10
    assert None in rows and all(v is None for v in rows[None].asDict().values())
    assert typed.count() == len(raw_lines)
    folder = exports.read_export(spark, scratch_dir, kind="reviews", fmt="json")
    assert folder.count() == len(raw_lines)


def test_bulk_export_casts_keep_text_and_null_out_of_range(spark):
    raw = spark.createDataFrame(
        [("007", " Café & Co ", "", 12.3456789, 4.5, 2**40, None)],
        "business_id string, name string, postal_code string, latitude double, stars double, "
        "review_count bigint, is_open bigint")
    [row] = exports.typed_businesses(raw).collect()
    assert row.business_id == "007" and row.name == " Café & Co " and row.postal_code == ""
    assert row.review_count is None and row.is_open is None
    assert row.latitude == pytest.approx(12.3456789, rel=1e-7)
    assert row.address is None


def test_review_dates_do_not_depend_on_session_time_zone(spark):
    raw = spark.createDataFrame([("2019-12-31T23:30:00-02:00",), ("2019-12-31 23:00:00",),
                                 ("2021-06-01",)], "date string")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        years = [r.review_year for r in exports.typed_reviews(raw).collect()]
        months = [r.review_month for r in marts.fact_reviews_calendar(
            exports.typed_reviews(raw)).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert years == [2020, 2019, 2021]
    assert months == [1, 12, 6]


def feed(spark, texts):
    base = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    rows = [(i, f"reviews/2024-07-01/part-000-{i}.json", base + dt.timedelta(minutes=i), t)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_FEED_SCHEMA)


def test_review_line_parsing(spark):
    # Made-up delivered lines, including deliberately corrupt ones.
    good = {"review_id": "r1", "user_id": "u", "business_id": "b", "stars": "4", "useful": 3.7,
            "funny": "2", "cool": 5000000000, "text": "café", "date": "2024-06-30",
            "extra": {"nested": True}}
    texts = [
        json.dumps(good),
        '{"review_id": "r2", "stars": "abc", "text": "caf\\u00e9", "date": "nope"}',
        json.dumps(good) + "}",
        '{"review_id": "r3"',
        "",
        '{"review_id"= "r4"}',
        '{"review_id": "r5"} trailing',
        '{"review_id": "r6", "useful": -2.9, "stars": null}',
    ]
    parsed = {r.line_id: r for r in lines.parse_review_lines(feed(spark, texts)).collect()}
    assert len(parsed) == len(texts)
    first = parsed[0]
    assert (first.stars, first.useful, first.funny, first.cool) == (4.0, 3, 2, None)
    assert first.text == "café" and first.review_date == dt.datetime(2024, 6, 30)
    assert parsed[1].stars is None and parsed[1].text == "café" and parsed[1].review_date is None
    for corrupt in (2, 3, 4, 5, 6):
        assert parsed[corrupt].review_id is None and parsed[corrupt].business_id is None
    assert parsed[7].useful == -2 and parsed[7].stars is None
    quarantined = sorted(r.line_id for r in lines.corrupt_lines(feed(spark, texts)).collect())
    assert quarantined == [2, 3, 4, 5, 6]


def test_business_line_parsing(spark):
    # Made-up delivered business lines.
    texts = [
        json.dumps({"business_id": "b1", "latitude": "35.5", "review_count": "many",
                    "is_open": True, "attributes": {"wifi": "free"}, "hours": None}),
        json.dumps({"business_id": "b2", "review_count": 12.9, "is_open": False,
                    "postal_code": "00501"}),
        '{"business_id": "b3", "stars": 4.5',
    ]
    parsed = {r.line_id: r for r in lines.parse_business_lines(feed(spark, texts)).collect()}
    assert parsed[0].latitude == 35.5 and parsed[0].review_count is None and parsed[0].is_open == 1
    assert parsed[0].categories is None
    assert parsed[1].review_count == 12 and parsed[1].is_open == 0
    assert parsed[1].postal_code == "00501"
    assert parsed[2].business_id is None and parsed[2].stars is None
