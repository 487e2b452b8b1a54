"""Every version of each business, with the times between which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.deliveries import DELIVERY_ORDER
from starmart.plans.marts import STAGING_CTES_SQL
from starmart.schemas import BUSINESS_FIELDS
from starmart.sources.catalog import Warehouse
from starmart.sources.lines import PARSED_BUSINESS_LINES_CTE_SQL, business_line_records

HISTORY_COLUMNS = (*BUSINESS_FIELDS, "valid_from", "valid_to")


def business_versions(first: DataFrame, delivered: DataFrame) -> DataFrame:
    """Versions of every business: distinct ``first`` rows, then each delivered row that changed something.

    ``delivered`` has the business columns, ``arrived_at`` and ``line_id``, and applies in that order. A row equal
    to its business's only current version changes nothing; any other one ends all current versions.
    """
    start = first.select(*BUSINESS_FIELDS).distinct()
    alone = F.count("*").over(Window.partitionBy("business_id")) == 1
    rows = start.select("*", alone.alias("alone"), F.lit(None).cast("timestamp").alias("arrived_at"),
                        F.lit(None).cast("long").alias("line_id"))
    rows = rows.unionByName(delivered.where("business_id is not null").select(
        *BUSINESS_FIELDS, F.lit(True).alias("alone"), *DELIVERY_ORDER))
    ordered = Window.partitionBy("business_id").orderBy(*DELIVERY_ORDER)
    now = F.struct(*BUSINESS_FIELDS)
    before = F.lag(F.when(F.col("alone"), now)).over(ordered)
    changes = rows.withColumn("changes", F.col("line_id").isNull() | ~before.eqNullSafe(now)).where("changes")
    # Read backwards, the change nearest to a version is the one that ended it.
    backwards = Window.partitionBy("business_id").orderBy(*(F.col(c).desc_nulls_last() for c in DELIVERY_ORDER))
    ended = F.last("arrived_at", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    return changes.select(*BUSINESS_FIELDS, F.col("arrived_at").alias("valid_from"), ended.alias("valid_to"))


def start_history(wh: Warehouse, businesses: DataFrame) -> DataFrame:
    """Store the history as it is before any delivery: the distinct rows of the raw business table."""
    nothing = businesses.sparkSession.createDataFrame([], "arrived_at timestamp, line_id long")
    delivered = businesses.select(*BUSINESS_FIELDS).where("false").join(nothing)
    wh.write_table(delivered, wh.raw("business_changes"))
    return wh.write_table(business_versions(businesses, delivered), wh.transform("business_history"))


def apply_history_delivery(wh: Warehouse, business_lines: DataFrame) -> DataFrame:
    """Add a delivery to the stored history; a line that was applied before is left out.

    The delivered rows are kept, one per line, so a line that arrives late takes its place in time, and any
    split into deliveries gives the same history. The bulk export is not read again: it is the history's start.
    """
    known = wh.spark.table(wh.raw("business_changes"))
    fresh = business_line_records(business_lines).where("json_valid and business_id is not null")
    fresh = fresh.select(*known.columns).join(known.select("line_id"), "line_id", "left_anti")
    changes = wh.write_table(known.unionByName(fresh.dropDuplicates(["line_id"])), wh.raw("business_changes"))
    first = wh.spark.table(wh.transform("business_history")).where("valid_from is null")
    return wh.write_table(business_versions(first, changes), wh.transform("business_history"))


# The same history in DuckDB SQL, with a window for each step.
_STATE = f"struct_pack({', '.join(f'{name} := {name}' for name in BUSINESS_FIELDS)})"

BUSINESS_HISTORY_SQL = (STAGING_CTES_SQL.rstrip() + ",\n" + PARSED_BUSINESS_LINES_CTE_SQL.strip()[len("WITH"):] + f""",
first_versions AS (SELECT DISTINCT * FROM stg_businesses),
steps AS (
    SELECT *, {_STATE} AS version, NULL::TIMESTAMP AS arrived, NULL::BIGINT AS line,
           count(*) OVER (PARTITION BY business_id) AS n_versions
    FROM first_versions
    UNION ALL
    SELECT {', '.join(BUSINESS_FIELDS)}, {_STATE}, arrived_at, line_id, 1
    FROM typed_business_lines WHERE json_valid AND business_id IS NOT NULL
),
compared AS (
    SELECT *, lag(CASE WHEN n_versions = 1 THEN version END)
              OVER (PARTITION BY business_id ORDER BY arrived NULLS FIRST, line NULLS FIRST) AS before
    FROM steps
),
changes AS (SELECT * FROM compared WHERE arrived IS NULL OR before IS DISTINCT FROM version)
SELECT {', '.join(f'c.{name}' for name in BUSINESS_FIELDS)}, c.arrived AS valid_from,
       (SELECT min(struct_pack(a := n.arrived, l := n.line)) FROM changes n
        WHERE n.business_id = c.business_id AND n.arrived IS NOT NULL
          AND (c.arrived IS NULL OR n.arrived > c.arrived OR n.arrived = c.arrived AND n.line > c.line)).a AS valid_to
FROM changes c""")
