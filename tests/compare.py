"""Multiset comparison of Spark results with DuckDB results over the same snapshot tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = [
    "landing_listing", "landing_json", "landing_rows", "processed_files", "raw_bookings", "raw_rejects", "events",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, numeric_text: bool = False):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__int__") and not isinstance(v, (int, bool, str)):
        return round(float(v), 6)
    if numeric_text and isinstance(v, str):
        try:
            f = float(v)
        except ValueError:
            return v
        return "nan" if math.isnan(f) else f
    return v


def rows_of(values, columns, numeric_text=()) -> Counter:
    return Counter(
        tuple(_norm(v, c in numeric_text) for v, c in zip(row, columns)) for row in values
    )


def assert_same(spark_df, con, sql: str, numeric_text=(), columns=None):
    columns = columns or spark_df.columns
    got = rows_of([tuple(r[c] for c in columns) for r in spark_df.collect()], columns, numeric_text)
    rel = con.sql(sql)
    want_cols = rel.columns
    idx = [want_cols.index(c) for c in columns]
    want = rows_of([tuple(r[i] for i in idx) for r in rel.fetchall()], columns, numeric_text)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}"
    )
