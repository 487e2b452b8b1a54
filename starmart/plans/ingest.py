"""Ingest: bulk exports into the typed raw tables, and the fact table write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from starmart.operators.quality import MART_GATE, observed_while_writing
from starmart.sources.catalog import Warehouse
from starmart.sources.exports import typed_businesses, typed_reviews

PREVIEW_BUSINESS_COLUMNS = ("business_id", "name", "city", "stars")
PREVIEW_REVIEW_COLUMNS = ("review_id", "business_id", "stars", "review_year")

# Fact layout: rows spread round-robin over this many files, Snappy, 128 MiB row groups.
FACT_FILES = 100
FACT_ROW_GROUP_BYTES = 128 * 1024 * 1024


@dataclass
class Loaded:
    """A written table read back, with a small preview for a manual look."""
    table: DataFrame
    preview: list


def ingest_businesses(wh: Warehouse, raw_businesses: DataFrame, preview_rows: int = 5) -> Loaded:
    """Replace the raw business table (ORC) with the typed twelve columns of the export."""
    wh.ensure_database(wh.raw_db)
    table = wh.write_table(typed_businesses(raw_businesses), wh.raw("businesses"), fmt="orc")
    return Loaded(table, wh.preview(wh.raw("businesses"), PREVIEW_BUSINESS_COLUMNS, preview_rows))


def ingest_reviews(wh: Warehouse, raw_reviews: DataFrame, preview_rows: int = 5) -> Loaded:
    """Replace the raw review table (ORC, one directory per review_year) with typed reviews.

    Every partition is replaced; rows without a parseable date go to the default partition.
    """
    wh.ensure_database(wh.raw_db)
    table = wh.write_table(typed_reviews(raw_reviews), wh.raw("reviews"), fmt="orc",
                           partition_by=("review_year",))
    return Loaded(table, wh.preview(wh.raw("reviews"), PREVIEW_REVIEW_COLUMNS, preview_rows))


@dataclass
class FactWrite:
    """A written table, its rows, and the values of its gate's checks, both seen during the write."""
    table: DataFrame
    seen: Observation

    @property
    def rows_written(self) -> int:
        return int(self.seen.get.get("rows") or 0)


def write_fact_table(wh: Warehouse, fact: DataFrame, name: str | None = None,
                     files: int = FACT_FILES, max_rows_per_file: int | None = None) -> FactWrite:
    """Write the review fact spread evenly over ``files`` Parquet files and count what landed.

    ``repartition(files)`` is a round-robin shuffle of every review (sorted first, so a retried
    task rebuilds the same files); choose ``files`` so that each file holds a few hundred MiB at
    the target scale. ``files=0`` skips that shuffle and writes one file per input split, and
    ``max_rows_per_file`` caps a file's rows either way. Rows are counted in the tasks that write them.
    """
    target = name or wh.transform("fact_reviews")
    options = {"parquet.block.size": str(FACT_ROW_GROUP_BYTES)}
    if max_rows_per_file:
        options["maxRecordsPerFile"] = str(max_rows_per_file)
    spread = fact.repartition(files) if files else fact
    counted, seen = observed_while_writing(spread, "fact_reviews", MART_GATE)
    table = wh.write_table(counted, target, fmt="parquet", compression="snappy", options=options)
    return FactWrite(table, seen)
