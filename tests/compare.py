"""Multiset comparison of Spark and DuckDB results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

VIEWS = ["landing_lines", "bronze_txn", "silver_txn", "store_orders", "products"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for v in VIEWS:
        con.execute(f"CREATE VIEW {v} AS SELECT * FROM read_parquet('{folder}/{v}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "is_integer") or type(v).__name__ == "Decimal":
        return float(f"{float(v):.9g}")
    return v


def key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_equal(a, b, rel=1e-7):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def compare(spark_df, folder: str, sql: str):
    """Return None when equal as multisets of rows, else a short description of the difference."""
    cols, expected = duck(folder, sql)
    got = [tuple(norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    want = [tuple(norm(x) for x in r) for r in expected]
    got.sort(key=key)
    want.sort(key=key)
    if len(got) != len(want):
        return f"row counts differ: spark {len(got)} vs DuckDB {len(want)}"
    for g, w in zip(got, want):
        if not rows_equal(g, w):
            return f"first difference: spark {g} vs DuckDB {w}"
    return None
