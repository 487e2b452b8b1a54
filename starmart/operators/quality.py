"""Data-quality checks.

Each check is a lazy aggregate over the checked relation. Reports combine checks with
``unionByName``; only the small report rows ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators.aggregates import value_counts


class QualityGateError(RuntimeError):
    """Raised when a quality gate fails; ``report`` holds the collected check rows."""

    def __init__(self, message: str, report):
        super().__init__(message)
        self.report = report


# -- failing-row checks ------------------------------------------------------------------------

def null_violations(df: DataFrame, column: str) -> DataFrame:
    """Every row whose column is NULL (an empty string is not NULL)."""
    return df.where(F.col(column).isNull())


def duplicate_keys(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL key on more than one row, with its row count (NULL keys are ignored)."""
    return (value_counts(df, column, min_count=2, where=F.col(column).isNotNull())
            .select(F.col(column).alias("unique_field"), "n_records"))


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Each non-NULL value outside the accepted list, with its row count (NULL passes)."""
    outside = F.col(column).isNotNull() & ~F.col(column).isin(list(values))
    return (value_counts(df, column, where=outside)
            .select(F.col(column).alias("value_field"), "n_records"))


def accepted_range(df: DataFrame, column: str, low, high) -> DataFrame:
    """Each non-NULL value outside the inclusive range, with its row count (NULL passes)."""
    outside = F.col(column).isNotNull() & ~F.col(column).between(low, high)
    return (value_counts(df, column, where=outside)
            .select(F.col(column).alias("value_field"), "n_records"))


# -- summary checks ----------------------------------------------------------------------------

def null_count(df: DataFrame, column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def check_unique(df: DataFrame, column: str, test: str) -> DataFrame:
    """One row: total rows, distinct non-NULL keys, and PASS only when they are equal.

    A single NULL key therefore fails, as does any repeated key.
    """
    return (df.agg(F.count(F.lit(1)).alias("total"),
                   F.count_distinct(column).alias("unique_count"))
            .select(F.lit(test).alias("test"), "total", "unique_count",
                    F.when(F.col("total") == F.col("unique_count"), F.lit("PASS"))
                    .otherwise(F.lit("FAIL")).alias("status")))


def null_key_check(df: DataFrame, relation: str, column: str) -> DataFrame:
    """One row: NULL keys of a relation, passing only at zero."""
    return (df.agg(null_count(df, column).alias("null_count"))
            .select(F.lit(relation).alias("relation"), F.lit(column).alias("column_name"),
                    "null_count", (F.col("null_count") == 0).alias("passed")))


@dataclass(frozen=True)
class Check:
    """A named check: an observed count over a relation and the rule it must satisfy."""
    name: str
    relation: str
    observed: str  # 'rows' or 'nulls:<column>'
    rule: str      # 'positive' or 'zero'


def _observed(df: DataFrame, observed: str) -> Column:
    if observed == "rows":
        return F.count(F.lit(1))
    kind, column = observed.split(":", 1)
    if kind == "nulls":
        return F.count_if(F.col(column).isNull())
    raise ValueError(f"unknown observation {observed!r}")


def check_report(relations: dict[str, DataFrame], checks) -> DataFrame:
    """Evaluate checks into rows of (check_name, relation, observed, passed).

    Checks on the same relation are computed in one aggregate, so each relation is scanned once.
    """
    by_relation: dict[str, list[Check]] = {}
    for check in checks:
        by_relation.setdefault(check.relation, []).append(check)
    parts = []
    for relation, group in by_relation.items():
        df = relations[relation]
        aggregated = df.agg(*[_observed(df, c.observed).alias(f"_c{i}")
                              for i, c in enumerate(group)])
        rows = F.array(*[
            F.struct(F.lit(c.name).alias("check_name"), F.lit(relation).alias("relation"),
                     F.col(f"_c{i}").cast("bigint").alias("observed"),
                     (F.col(f"_c{i}") > 0 if c.rule == "positive" else F.col(f"_c{i}") == 0)
                     .alias("passed"))
            for i, c in enumerate(group)])
        parts.append(aggregated.select(F.inline(rows)))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def observed_while_writing(df: DataFrame, relation: str, checks) -> tuple[DataFrame, Observation]:
    """``df``, and the values that the relation's checks will have once ``df`` is written.

    Spark collects them in the tasks that write, so the written table is not read again for its checks.
    """
    seen = Observation()
    wanted = [check for check in checks if check.relation == relation]
    values = [_observed(df, check.observed).alias(check.name) for check in wanted]
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *values), seen


def observed_report(spark: SparkSession, seen: dict[str, Observation], checks) -> DataFrame:
    """The rows of ``check_report``, from what was seen of each relation while it was written."""
    values = {relation: observation.get for relation, observation in seen.items()}
    rows = [(check.name, check.relation, count, count > 0 if check.rule == "positive" else count == 0)
            for check in checks for count in [int(values[check.relation].get(check.name) or 0)]]
    return spark.createDataFrame(rows, "check_name string, relation string, observed bigint, passed boolean")


def quality_gate(report: DataFrame, what: str = "quality gate"):
    """Collect a (small) check report and raise QualityGateError if any check failed."""
    rows = report.collect()
    failed = [r for r in rows if not r["passed"]]
    if failed:
        names = ", ".join(r["check_name"] for r in failed)
        raise QualityGateError(f"{what} failed: {names}", rows)
    return rows


# The transformation gate: both marts non-empty and no NULL business id in the dimension.
MART_GATE = (
    Check("dim_business_not_empty", "dim_business", "rows", "positive"),
    Check("fact_reviews_not_empty", "fact_reviews", "rows", "positive"),
    Check("dim_business_null_business_id", "dim_business", "nulls:business_id", "zero"),
)

# The same rules checked on the staging inputs before any mart is replaced: the dimension has a
# row per staged business and the fact a row per staged review.
STAGING_GATE = (
    Check("stg_businesses_not_empty", "stg_businesses", "rows", "positive"),
    Check("stg_reviews_not_empty", "stg_reviews", "rows", "positive"),
    Check("stg_businesses_null_business_id", "stg_businesses", "nulls:business_id", "zero"),
)


def relation_audit(spark: SparkSession, relations) -> DataFrame:
    """For each (layer, name, relation) whether it exists and its row count (NULL if missing).

    Existing relations are refreshed first so the count sees the latest files.
    """
    parts = []
    for layer, label, name in relations:
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)
            part = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(layer).alias("layer"), F.lit(label).alias("relation"),
                F.lit(True).alias("exists"), F.col("row_count"))
        else:
            part = spark.range(1).select(
                F.lit(layer).alias("layer"), F.lit(label).alias("relation"),
                F.lit(False).alias("exists"), F.lit(None).cast("bigint").alias("row_count"))
        parts.append(part)
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report
