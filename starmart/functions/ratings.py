"""Rating rounding and rating tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating tiers: lower bound (inclusive) of the rounded mean rating and its label, checked from the
# top; anything below the last bound, NULL included, is the default tier.
RATING_TIERS = (
    (4.5, "Elite"),
    (4.0, "Excellent"),
    (3.5, "Good"),
    (3.0, "Average"),
)
DEFAULT_TIER = "Below Average"


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round half away from zero at ``places`` decimals, on the decimal form of the value.

    Spark's ``round`` rounds the shortest decimal representation of a DOUBLE, so a mean of
    41/40 (1.025) gives 1.03, as decimal arithmetic does; ``bround`` would give 1.02.
    """
    return F.round(value, places)


def rating_category(rating: Column, tiers=RATING_TIERS, default: str = DEFAULT_TIER) -> Column:
    """Label of the first tier whose lower bound the rating reaches."""
    expr = None
    for bound, label in tiers:
        cond = rating >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
