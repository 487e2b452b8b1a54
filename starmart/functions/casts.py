"""Lenient casts from raw export values to the warehouse's typed columns.

Spark 4 runs in ANSI mode, where a plain cast of a bad value raises. The warehouse instead turns a
bad or out-of-range value into NULL and keeps the row, so every cast here is a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# A JSON number, or a string holding a decimal number: optional sign, digits with an optional
# fraction (or a fraction alone), optional exponent; surrounding spaces allowed.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def json_float(text: Column) -> Column:
    """FLOAT of a number written as text (a JSON number or numeric string), else NULL."""
    return F.when(text.rlike(NUMBER_TEXT), text.try_cast("double").try_cast("float"))


def json_int(text: Column, booleans: bool = False) -> Column:
    """INT of a number written as text, fractions truncated toward zero.

    Values outside the 32-bit range and non-numeric text give NULL. With ``booleans`` the JSON
    literals ``true`` and ``false`` give 1 and 0, spelt just so.
    """
    number = F.when(text.rlike(NUMBER_TEXT), text.try_cast("double").try_cast("int"))
    if not booleans:
        return number
    return (F.when(text == "true", F.lit(1))
            .when(text == "false", F.lit(0))
            .otherwise(number))


def to_float(column: Column, source_type: DataType) -> Column:
    """FLOAT from an export column: the nearest 32-bit value of a number, or parsed text."""
    if isinstance(source_type, StringType):
        return json_float(column)
    return column.try_cast("float")


def to_int(column: Column, source_type: DataType, booleans: bool = False) -> Column:
    """INT from an export column; NULL outside the 32-bit range, fractions truncated."""
    if isinstance(source_type, StringType):
        return json_int(column, booleans=booleans)
    if isinstance(source_type, NumericType):
        return column.try_cast("int")
    return column.try_cast("int")


# The same lenient casts in DuckDB SQL, for the SQL statements of expected results.
_NUMBER_SQL = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def json_float_sql(column: str) -> str:
    return (f"(CASE WHEN regexp_full_match({column}, '{_NUMBER_SQL}') "
            f"THEN CAST(TRY_CAST(trim({column}) AS DOUBLE) AS FLOAT) END)")


def json_int_sql(column: str, booleans: bool = False) -> str:
    number = (f"(CASE WHEN regexp_full_match({column}, '{_NUMBER_SQL}') "
              f"THEN TRY_CAST(trunc(TRY_CAST(trim({column}) AS DOUBLE)) AS INTEGER) END)")
    if not booleans:
        return number
    return f"(CASE WHEN {column} = 'true' THEN 1 WHEN {column} = 'false' THEN 0 ELSE {number} END)"
