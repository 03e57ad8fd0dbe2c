"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["train_users", "test_users", "train_transactions", "test_transactions", "payment_log"]


def duck(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None) - (v.utcoffset() or v.utcoffset())
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if math.isinf(v):
            return (2, "inf" if v > 0 else "-inf")
        return (1, round(v, 6))
    if isinstance(v, (int,)):
        return (1, v)
    if hasattr(v, "isoformat"):
        return (3, v.isoformat())
    return (4, str(v))


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return _ts(a) == _ts(b)
    return a == b


def _ts(v):
    import datetime as dt

    if v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def assert_same(spark_df, sf_dir: str, sql: str, tol: float = 1e-9):
    cols, expected = duck(sf_dir, sql)
    got_rows = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols or sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    order = [cols.index(c) for c in spark_df.columns]
    expected = [tuple(r[i] for i in order) for r in expected]
    assert len(got_rows) == len(expected), (len(got_rows), len(expected))
    key = lambda r: tuple(_norm(_ts(v) if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) else v) for v in r)
    got_rows.sort(key=key)
    expected.sort(key=key)
    for g, e in zip(got_rows, expected):
        for c, a, b in zip(spark_df.columns, g, e):
            assert _close(a, b, tol), (c, g, e)
