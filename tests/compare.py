"""Compare a Spark result with DuckDB reference SQL over the same source tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("shop_products", "shop_customers", "shop_transactions", "shop_click_events",
          "catalog_feed_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # A non-UTC zone on purpose: the reference SQL must not depend on the connection's zone.
    con.execute("SET TimeZone = 'America/New_York'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, Decimal):
        return ("num", float(value))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", value)
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", float(value))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    return ("v", value)


def _key(row):
    return tuple((0,) if v is None else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "num" and b[0] == "num":
        return a[1] == b[1] or math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def normalised_rows(rows):
    out = [tuple(None if v is None else _norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, sql: str, folder: str, columns: list[str] | None = None):
    """Spark rows equal DuckDB rows as bags (doubles compared to 1e-9)."""
    con = duck(folder)
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    if columns is None:
        assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = normalised_rows([tuple(r) for r in spark_df.collect()])
    want = normalised_rows(duck_rows)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row differs:\n spark  {g}\n duckdb {w}"
