"""Versions of businesses over several deliveries, cohorts, local leaders and words of reviews, on made-up rows."""

from __future__ import annotations

import random
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import audience, deliveries, history, marts
from starmart.schemas import BUSINESS_COLUMNS, BUSINESS_FIELDS
from starmart.sources.catalog import Warehouse
from tests.compare import rows_of

BUSINESS = ", ".join(f"{name} {kind}" for name, kind in BUSINESS_COLUMNS)


def business(key, name="n", stars=4.0, city="Rome", state="IT", categories="Food"):
    return (key, name, None, city, state, None, None, None, stars, 1, 1, categories)


def delivered(spark, lines):
    """Lines of (line_id, seconds, business_id, name), as a feed delivers them."""
    rows = [(n, "f", at, f'{{"business_id":"{key}","name":"{name}","stars":4.0,"city":"Rome","state":"IT","review_count":1,'
             f'"is_open":1,"categories":"Food"}}' if key else "{broken") for n, at, key, name in lines]
    return spark.createDataFrame(rows, "line_id long, source_file string, at long, line string").select(
        "line_id", "source_file", F.timestamp_seconds("at").alias("arrived_at"), "line")


def versions(df):
    return sorted(((r["business_id"], r["name"], r["valid_from"] and int(r["valid_from"].timestamp()),
                   r["valid_to"] and int(r["valid_to"].timestamp())) for r in df.collect()), key=str)


def test_versions_open_and_close(spark):
    first = spark.createDataFrame([business("a"), business("a"), business("b"), business("b", "other"), business("c")], BUSINESS)
    wh = Warehouse.isolated(spark)
    history.start_history(wh, first)
    lines = delivered(spark, [(1, 10, "a", "n"), (2, 20, "a", "new"), (3, 20, "a", "n"), (4, 30, "b", "n"), (5, 5, "d", "n"),
                              (6, 40, "d", "n"), (7, 50, None, "")])
    found = history.apply_history_delivery(wh, lines)
    assert sorted(map(str, versions(found))) == sorted(map(str, [
        ("a", "n", None, 20), ("a", "new", 20, 20), ("a", "n", 20, None), ("b", "n", None, 30), ("b", "other", None, 30),
        ("b", "n", 30, None), ("c", "n", None, None), ("d", "n", 5, None)]))
    again = history.apply_history_delivery(wh, lines)
    assert versions(again.where("valid_to is null and valid_from is not null")) == [("a", "n", 20, None), ("b", "n", 30, None), ("d", "n", 5, None)]
    assert again.count() == 8


def test_any_split_into_deliveries_gives_the_same_history(spark, odd):
    whole = rows_of(jobs.business_history(spark, odd).toPandas())
    wh = Warehouse.isolated(spark)
    history.start_history(wh, jobs.staged(spark, odd)[0])
    lines = jobs.business_line_feed(spark, odd)
    for part in (2, 0, 1):
        history.apply_history_delivery(wh, lines.where(F.col("line_id") % 3 == part))
    table = spark.table(wh.transform("business_history"))
    assert rows_of(table.toPandas()) == whole
    current = table.where("valid_to is null").select(*BUSINESS_FIELDS)
    merged = deliveries.merge_business_lines(jobs.staged(spark, odd)[0], lines).distinct()
    assert rows_of(current.toPandas()) == rows_of(merged.toPandas())


def test_leaders_break_ties_and_merge_spellings(spark):
    rows = [business(f"b{n:02}", categories=" Food , Bars,,Food") for n in range(12)]
    rows += [business("b00", city=" ROME\t", state="it "), business("b01", city=None), business("few", categories="Bars"), business("none", categories=None)]
    stats = spark.createDataFrame([(f"b{n:02}", 10 + n % 2, 4.0 + (n == 5)) for n in range(12)] + [("few", 9, 5.0), ("none", 50, 5.0)],
                                  "business_id string, total_reviews long, actual_avg_rating double")
    found = defaultdict(list)
    for r in audience.city_category_leaders(spark.createDataFrame(rows, BUSINESS), stats).orderBy("place").collect():
        found[r["state"], r["city"], r["category"]].append((r["place"], r["business_id"]))
    best = ["b05", "b01", "b03", "b07", "b09", "b11", "b00", "b02", "b04", "b06"]
    assert found["IT", "rome", "Food"] == found["IT", "rome", "Bars"] == list(enumerate(best, 1))
    assert found["IT", None, "Food"] == [(1, "b01")] and len(found) == 3


def test_leaders_are_cut_down_before_the_shuffle(spark, sf0001):
    stg_b, stg_r = jobs.staged(spark, sf0001)
    plan = audience.city_category_leaders(stg_b, marts.business_review_stats(stg_r))._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan[plan.index("WindowGroupLimit"):] and plan.count("WindowGroupLimit") >= 2


def test_turning_points_of_made_up_ratings(spark):
    def rows(key, stars):
        return [(key, f"20{10 + at // 12:02}-{at % 12 + 1:02}-01", value) for at, value in enumerate(stars)]

    made = rows("fell", [5.0] * 15 + [2.0] * 12) + rows("same", [3.0] * 40) + rows("few", [1.0] * 9 + [5.0] * 10)
    # Ratings go up and down alike: two splits gain the same, and the earlier one counts.
    made += rows("tie", [1.0] * 10 + [5.0] * 10 + [1.0] * 10)
    made += [("moment", "2020-01-01", 1.0)] * 10 + [("moment", "2020-01-02", 5.0)] * 10 + [("moment", "2020-01-02", float("nan"))]
    reviews = spark.createDataFrame(made, "business_id string, day string, stars float").select(
        "business_id", "stars", F.to_timestamp("day").alias("review_date"), F.year(F.to_date("day")).alias("review_year"))
    found = {r["business_id"]: (str(r["changed_at"])[:10], r["n_before"], r["n_after"], r["avg_before"], r["avg_after"])
             for r in audience.rating_turning_points(reviews).collect()}
    assert found == {"fell": ("2011-04-01", 15, 12, 5.0, 2.0), "tie": ("2010-11-01", 10, 20, 1.0, 3.0),
                     "moment": ("2020-01-02", 10, 10, 1.0, 5.0)}


@pytest.mark.parametrize("seed", range(3))
def test_retention_equals_a_plain_count(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice(["u1", "u2", "u3", "U1", None]), rng.choice([2019, 2020, 2021, None])) for _ in range(40)]
    users = defaultdict(lambda: defaultdict(int))
    for user, year in rows:
        if user and year:
            users[user][year] += 1
    expected = set()
    for cohort in {min(years) for years in users.values()}:
        members = [years for years in users.values() if min(years) == cohort]
        for year in {year for years in members for year in years}:
            active = sum(year in years for years in members)
            expected.add((cohort, year, len(members), active, active / len(members), sum(years.get(year, 0) for years in members)))
    found = audience.reviewer_retention(spark.createDataFrame(rows, "user_id string, review_year int")).collect()
    assert {tuple(row) for row in found} == expected


def test_words_equal_a_plain_count(spark):
    texts = [("Café CAFÉ café naïve", 5.0), ("good-food, GOOD food_42 ٣٤ x²", None), ("😀good😀", 1.0), ("ΟΔΟΣ Straße ǅ", 3.0), ("", 2.0), (None, 2.0),
             ("हिन्दी न्", 4.0), ("a\nb\ta", 0.0), ("a\nb\ta", 0.0)]
    words = defaultdict(list)
    for text, stars in texts:
        lowered = (text or "").lower()
        kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in lowered)
        for word in set(kept.split()):
            words[word].append(stars)
    expected = {(word, len(stars), sum(s for s in stars if s is not None) / len(known) if (known := [s for s in stars if s is not None]) else None)
                for word, stars in words.items()}
    rows = spark.createDataFrame(texts, "text string, stars float")
    assert {tuple(row) for row in audience.review_word_ratings(rows).collect()} == expected
    twice = rows.withColumn("text", F.concat_ws(" ", "text", F.upper("text")))
    plain = rows.where("text not like '%ß%'")
    assert rows_of(audience.review_word_ratings(twice.where("text not like '%ß%'")).toPandas()) == rows_of(audience.review_word_ratings(plain).toPandas())
