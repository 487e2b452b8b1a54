"""Reusable DataFrame operators: aggregates, quality checks, dedup and upsert."""

from starmart.operators.aggregates import (
    distinct_customers, review_metrics, value_counts,
)
from starmart.operators.merge import latest_per_key, upsert
from starmart.operators.quality import (
    QualityGateError, accepted_range, accepted_values, check_unique, duplicate_keys,
    null_violations, quality_gate,
)

__all__ = [
    "distinct_customers", "review_metrics", "value_counts", "latest_per_key", "upsert",
    "QualityGateError", "accepted_range", "accepted_values", "check_unique", "duplicate_keys",
    "null_violations", "quality_gate",
]
