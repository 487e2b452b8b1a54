"""Review date parsing and calendar parts, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted review date forms:
#   'YYYY-MM-DD'                                  a date alone, read as midnight UTC
#   'YYYY-MM-DD HH:MM:SS[.fraction]'              wall-clock time in UTC
#   'YYYY-MM-DDTHH:MM:SS[.fraction](Z|+HH:MM|-HH:MM)'  ISO 8601 with an offset, converted to UTC
DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_TIME_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
ISO_WITH_OFFSET = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
                   r"(Z|[+-][0-9]{2}:[0-9]{2})\z")


def parse_review_timestamp(text: Column) -> Column:
    """TIMESTAMP of a review date string; any other text, '' or NULL gives NULL.

    Forms without an offset get an explicit 'Z', so the instant never depends on the session
    time zone. Impossible dates such as 2019-02-30 give NULL.
    """
    normalised = (F.when(text.rlike(DATE_ONLY), F.concat(text, F.lit(" 00:00:00Z")))
                  .when(text.rlike(DATE_TIME_UTC), F.concat(text, F.lit("Z")))
                  .when(text.rlike(ISO_WITH_OFFSET), text))
    return F.try_to_timestamp(normalised)


def _utc_wall_clock(ts: Column) -> Column:
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_year(ts: Column) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(_utc_wall_clock(ts))


def utc_month(ts: Column) -> Column:
    """Month (1 to 12) of a timestamp in UTC, whatever the session time zone."""
    return F.month(_utc_wall_clock(ts))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, as a DATE."""
    return F.to_date(_utc_wall_clock(ts))


def review_date_sql(column: str) -> str:
    """The same review date rule in DuckDB SQL, for SQL statements of expected results (UTC TIMESTAMP or NULL)."""
    c = column
    return rf"""(CASE
      WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        THEN CAST(TRY_CAST({c} AS DATE) AS TIMESTAMP)
      WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,9}})?')
        THEN TRY_CAST({c} AS TIMESTAMP)
      WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,9}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})')
        THEN TRY_CAST(replace(regexp_extract({c}, '^(.*T[0-9:.]+)(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', 1), 'T', ' ') AS TIMESTAMP)
             - to_minutes(CAST(CASE WHEN {c} LIKE '%Z' THEN 0
                   ELSE (CASE WHEN substr({c}, -6, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr({c}, -5, 2) AS INTEGER) * 60 + CAST(substr({c}, -2, 2) AS INTEGER))
                   END AS BIGINT))
    END)"""
