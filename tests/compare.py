"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

FEED_TABLES = ("businesses", "reviews", "review_lines", "business_lines")


def canon(value):
    """A comparable text form: NULLs unified, floats to 9 decimals, timestamps as naive UTC."""
    if value is None or value is pd.NaT:
        return "<NULL>"
    if isinstance(value, float):
        if math.isnan(value):
            return "<NULL>"
        rounded = round(value, 9)
        return str(int(rounded)) if rounded == int(rounded) else repr(rounded)
    if isinstance(value, bool):
        return str(value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return canon(value.item())
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, dt.date):
        return pd.Timestamp(value).isoformat()
    return str(value)


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    frame = pdf.astype(object).where(pd.notna(pdf), None)
    return sorted(tuple(canon(v) for v in row) for row in frame.itertuples(index=False))


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns)
    left, right = rows_of(got), rows_of(duck_df)
    if left != right:
        only_left = sorted(set(left) - set(right))[:3]
        only_right = sorted(set(right) - set(left))[:3]
        raise AssertionError(f"{len(left)} vs {len(right)} rows; only in Spark: {only_left}; "
                             f"only in DuckDB: {only_right}")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in FEED_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con
