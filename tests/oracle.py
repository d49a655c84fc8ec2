"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = ("purchases", "menu", "members", "products", "sensor_lines", "stock_items", "cart_requests",
          "delivery_carts", "ledger_history", "stock_changes", "form_entries", "staff_records")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "∅"
    if isinstance(v, float) and math.isnan(v):
        return "∅"
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        return str(int(f)) if f.is_integer() and abs(f) < 2**53 else f"{f:.10g}"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
        return v.date().isoformat()
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(tuple(_cell(v) for v in r) for r in df.itertuples(index=False, name=None))


def assert_same(spark_df, sql: str, folder: str) -> None:
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    assert rows(got) == rows(want)
