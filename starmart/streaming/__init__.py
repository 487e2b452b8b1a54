"""Structured Streaming jobs over the delivered line feeds."""

from starmart.streaming.landing_load import load_landing_folder, quarantined_lines
from starmart.streaming.review_stream import (
    INGESTED_REVIEW_SCHEMA, business_metrics, daily_review_counts, merge_if_newer, read_line_stream,
    review_day_states, start_business_metrics, start_daily_review_counts, start_review_ingest, start_review_upsert,
    upserted_reviews,
)
from starmart.streaming.versioned import SnapshotTable

__all__ = [
    "INGESTED_REVIEW_SCHEMA", "business_metrics", "daily_review_counts", "load_landing_folder",
    "merge_if_newer", "quarantined_lines", "review_day_states", "read_line_stream",
    "start_business_metrics", "start_daily_review_counts", "start_review_ingest",
    "start_review_upsert", "upserted_reviews", "SnapshotTable",
]
