"""Column expressions used across the warehouse. All are built-in Spark expressions (JVM side)."""

from starmart.functions.casts import json_float, json_int, to_float, to_int
from starmart.functions.json_lines import parse_json_object
from starmart.functions.ratings import RATING_TIERS, rating_category, round_half_up
from starmart.functions.timestamps import parse_review_timestamp, utc_month, utc_year

__all__ = [
    "json_float", "json_int", "to_float", "to_int", "parse_json_object", "RATING_TIERS",
    "rating_category", "round_half_up", "parse_review_timestamp", "utc_month", "utc_year",
]
