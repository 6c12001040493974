"""Comparison helpers: a Spark result against a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["raw_tweets", "employees", "support_calls", "call_files", "raw_customers",
          "raw_restaurants", "raw_menu_items", "raw_orders", "raw_order_items", "raw_deliveries"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def assert_same_rows(spark_rows, oracle_rows, ordered=False, rel=1e-9):
    """Multiset (or ordered) equality with a relative tolerance on doubles."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in oracle_rows]
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y)
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                assert math.isclose(u, w, rel_tol=rel, abs_tol=1e-9), (i, x, y)
            else:
                assert u == w, (i, x, y)


def compare_with_sql(df, root, sql, ordered=False, sort_cols=None):
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    if ordered and sort_cols:
        # only the sort columns' order is fixed: compare order of those, then multisets
        idx = [df.columns.index(c) for c in sort_cols]
        assert [tuple(_norm(r[i]) for i in idx) for r in rows] == \
            [tuple(_norm(r[i]) for i in idx) for r in expected]
        ordered = False
    assert_same_rows(rows, expected, ordered=ordered)
