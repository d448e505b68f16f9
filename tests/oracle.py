"""Run reference SQL in DuckDB over a data folder and compare with Spark rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = (
    "invoice_messages", "store_transactions", "source_files", "revenue_history",
    "quantity_history", "product_revenue_history", "store_revenue_history", "metric_updates",
)


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, bytes | bytearray | memoryview):
        return bytes(value)
    return value


def duckdb_rows(root: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())
