"""Who reviews and what they say: local best-of lists, cohorts of reviewers, and the words of reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.ratings import DEFAULT_TIER, RATING_TIERS, round_half_up
from starmart.plans.marts import MARTS_CTES_SQL, TOP_RATED_MIN_REVIEWS
from starmart.plans.staging import STAGING_CTES_SQL

LEADERS = 10
#: Letters, combining marks and decimal digits; anything else parts words.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _stripped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def city_category_leaders(stg_businesses: DataFrame, stats: DataFrame, places: int = LEADERS) -> DataFrame:
    """The best-rated businesses of each city and category among those with at least ten reviews.

    ``stats`` are the ``business_review_stats``. A business counts once per group, however its rows spell the city.
    Spark keeps only each task's best ``places`` of a group before the shuffle that ranks them, so a category that
    a whole city shares does not gather in one task.
    """
    rated = stats.where(F.col("total_reviews") >= TOP_RATED_MIN_REVIEWS).select(
        "business_id", F.coalesce(round_half_up("actual_avg_rating", 2), F.lit(0.0)).alias("avg_rating"), "total_reviews")
    listed = stg_businesses.select(
        "business_id", "name", F.upper(_stripped(F.col("state"))).alias("state"), F.lower(_stripped(F.col("city"))).alias("city"),
        F.explode(F.split("categories", ",")).alias("category"))
    listed = listed.withColumn("category", _stripped(F.col("category"))).where("category != ''")
    found = listed.join(rated, "business_id").groupBy(
        "state", "city", "category", "business_id", "avg_rating", "total_reviews").agg(F.min("name").alias("name"))
    best = Window.partitionBy("state", "city", "category").orderBy(
        F.desc("avg_rating"), F.desc("total_reviews"), F.asc("business_id"))
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= places).select(
        "state", "city", "category", "place", "business_id", "name", "avg_rating", "total_reviews")


def reviewer_retention(stg_reviews: DataFrame) -> DataFrame:
    """Per year of first review and review year: how many of that year's new reviewers write, and how much.

    Reviews are read once: a reviewer's rows become one list of years, whose first is the cohort.
    """
    yearly = stg_reviews.where("user_id is not null and review_year is not null").groupBy("user_id", "review_year").agg(
        F.count("*").alias("n"))
    reviewers = yearly.groupBy("user_id").agg(F.min("review_year").alias("cohort_year"),
                                              F.collect_list(F.struct("review_year", "n")).alias("years"))
    active = reviewers.select("cohort_year", F.inline("years")).groupBy("cohort_year", "review_year").agg(
        F.count("*").alias("active_reviewers"), F.sum("n").alias("n_reviews"))
    # All of a cohort write in its first year.
    size = F.max(F.when(F.col("review_year") == F.col("cohort_year"), F.col("active_reviewers"))).over(
        Window.partitionBy("cohort_year"))
    return active.withColumn("cohort_size", size).select(
        "cohort_year", "review_year", "cohort_size", "active_reviewers",
        (F.col("active_reviewers") / F.col("cohort_size")).alias("retention"), "n_reviews")


def review_word_ratings(stg_reviews: DataFrame) -> DataFrame:
    """Per word the reviews that use it and their mean stars.

    A review's words are made distinct within its row. Each task adds up its own words before the shuffle, so a
    word of nearly all reviews arrives as one row per task.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    return stg_reviews.select("stars", F.explode(words).alias("word")).groupBy("word").agg(
        F.count("*").alias("n_reviews"), F.avg("stars").alias("avg_stars"))


def ranking_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Businesses that enter or leave the ranking or change their tier, with their figures in both rankings."""
    tiers = [label for _, label in RATING_TIERS] + [DEFAULT_TIER]
    figures = ("avg_rating", "total_reviews", "rating_category")

    def side(ranking: DataFrame, name: str) -> DataFrame:
        # A business listed under several names or cities has the same figures in each row.
        return ranking.select("business_id", *(F.col(figure).alias(f"{name}_{figure}") for figure in figures)).distinct()

    both = side(old, "old").join(side(new, "new"), "business_id", "full")
    before, after = (F.array_position(F.lit(tiers), F.col(f"{name}_rating_category")) for name in ("old", "new"))
    change = (F.when(F.col("old_rating_category").isNull(), "entered").when(F.col("new_rating_category").isNull(), "left")
              .when(after < before, "up").when(after > before, "down"))
    return both.withColumn("change", change).where("change is not null").select(
        "business_id", "change", *(f"{name}_{figure}" for figure in figures for name in ("old", "new")))


def rating_turning_points(stg_reviews: DataFrame, least: int = 10) -> DataFrame:
    """Per business the moment that best parts its reviews into two times of different ratings.

    A split has ``least`` reviews on each side. Its gain is what it takes off the sum of squared deviations. Running
    sums are formed within each year and the years' sums added, so a business with very many reviews is dealt
    over as many tasks as it has years.
    """
    rows = stg_reviews.where("business_id is not null and review_date is not null and stars is not null and not isnan(stars) "
                             "and abs(stars) < double('infinity')")
    moments = rows.groupBy("business_id", "review_year", "review_date").agg(
        F.count("*").alias("n"), F.sum("stars").alias("stars"), F.min("stars").alias("low"), F.max("stars").alias("high"))
    whole = Window.partitionBy("business_id")
    so_far = whole.orderBy("review_year")
    years = moments.groupBy("business_id", "review_year").agg(
        F.sum("n").alias("n"), F.sum("stars").alias("stars"), F.min("low").alias("low"), F.max("high").alias("high"))
    years = years.select(
        "business_id", "review_year", (F.sum("n").over(so_far) - F.col("n")).alias("years_n"),
        (F.sum("stars").over(so_far) - F.col("stars")).alias("years_stars"), F.sum("n").over(whole).alias("all_n"),
        F.sum("stars").over(whole).alias("all_stars"), (F.min("low").over(whole) < F.max("high").over(whole)).alias("differ"))
    in_year = Window.partitionBy("business_id", "review_year").orderBy("review_date")
    splits = moments.select("business_id", "review_year", F.col("review_date").alias("changed_at"),
                            (F.sum("n").over(in_year) - F.col("n")).alias("n"), (F.sum("stars").over(in_year) - F.col("stars")).alias("stars"))
    splits = splits.join(years.where("differ"), ["business_id", "review_year"]).select(
        "business_id", "changed_at", (F.col("n") + F.col("years_n")).alias("n_before"),
        (F.col("stars") + F.col("years_stars")).alias("before"), "all_n", "all_stars")
    splits = splits.withColumn("n_after", F.col("all_n") - F.col("n_before")).where(
        (F.col("n_before") >= least) & (F.col("n_after") >= least)).select(
        "business_id", "changed_at", "n_before", "n_after", F.try_divide("before", "n_before").alias("avg_before"),
        F.try_divide(F.col("all_stars") - F.col("before"), "n_after").alias("avg_after"))
    apart = F.col("avg_before") - F.col("avg_after")
    splits = splits.withColumn("gain", F.col("n_before") * F.col("n_after") / (F.col("n_before") + F.col("n_after")) * apart * apart)
    best = splits.groupBy("business_id").agg(F.max("gain").alias("best"))
    # Gains that differ by rounding alone count as equal; of those the earliest split wins.
    split = F.struct("changed_at", "n_before", "n_after", "avg_before", "avg_after")
    return (splits.join(best, "business_id").where(F.col("gain") >= F.col("best") * (1 - 1e-9))
            .groupBy("business_id").agg(F.min(split).alias("split")).select("business_id", "split.*"))


# -- the same results in DuckDB SQL ---------------------------------------------------------------

CITY_CATEGORY_LEADERS_SQL = MARTS_CTES_SQL + """,
placed AS (
    SELECT DISTINCT upper(trim(b.state)) AS state, lower(trim(b.city)) AS city, trim(c.category) AS category, b.business_id
    FROM stg_businesses b, unnest(string_split(b.categories, ',')) AS c(category) WHERE trim(c.category) != ''
),
rated AS (SELECT DISTINCT business_id, avg_rating, total_reviews FROM top_rated_businesses)
SELECT state, city, category,
       CAST(row_number() OVER (PARTITION BY state, city, category
                               ORDER BY avg_rating DESC, total_reviews DESC, business_id) AS INTEGER) AS place,
       business_id, avg_rating, total_reviews
FROM placed JOIN rated USING (business_id) QUALIFY place <= 10"""

REVIEWER_RETENTION_SQL = STAGING_CTES_SQL + """,
rows_of AS (SELECT user_id, review_year FROM stg_reviews WHERE user_id IS NOT NULL AND review_year IS NOT NULL),
cohorts AS (SELECT user_id, min(review_year) AS cohort_year FROM rows_of GROUP BY user_id),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY cohort_year)
SELECT cohort_year, review_year, cohort_size, count(DISTINCT user_id) AS active_reviewers,
       count(DISTINCT user_id) / cohort_size AS retention, count(*) AS n_reviews
FROM rows_of JOIN cohorts USING (user_id) JOIN sizes USING (cohort_year)
GROUP BY cohort_year, review_year, cohort_size"""

REVIEW_WORD_RATINGS_SQL = STAGING_CTES_SQL + r"""
SELECT word, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM (SELECT stars, unnest(list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM stg_reviews)
GROUP BY word"""

RATING_TURNING_POINTS_SQL = STAGING_CTES_SQL + """,
rated AS (SELECT business_id, review_date, CAST(stars AS DOUBLE) AS stars FROM stg_reviews
          WHERE business_id IS NOT NULL AND review_date IS NOT NULL AND isfinite(stars)),
moments AS (SELECT DISTINCT business_id, review_date FROM rated),
splits AS (
    SELECT m.business_id, m.review_date AS changed_at,
           count(*) FILTER (WHERE r.review_date < m.review_date) AS n_before,
           count(*) FILTER (WHERE r.review_date >= m.review_date) AS n_after,
           avg(r.stars) FILTER (WHERE r.review_date < m.review_date) AS avg_before,
           avg(r.stars) FILTER (WHERE r.review_date >= m.review_date) AS avg_after,
           min(r.stars) < max(r.stars) AS differ
    FROM moments m JOIN rated r ON r.business_id = m.business_id GROUP BY ALL
),
gains AS (SELECT *, n_before * n_after / (n_before + n_after) * (avg_before - avg_after) ** 2 AS gain
          FROM splits WHERE differ AND n_before >= 10 AND n_after >= 10),
best AS (SELECT business_id, max(gain) AS gain FROM gains GROUP BY business_id)
SELECT g.business_id, g.changed_at, g.n_before, g.n_after, g.avg_before, g.avg_after
FROM gains g JOIN best b ON g.business_id = b.business_id AND g.gain >= (1 - 1e-9) * b.gain
QUALIFY row_number() OVER (PARTITION BY g.business_id ORDER BY g.changed_at) = 1"""
