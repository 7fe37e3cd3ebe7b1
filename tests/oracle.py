"""Compare Spark results with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = ("campaigns", "daily_spend", "customers", "purchases", "impressions", "ad_clicks")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{round(v, 6):+030.6f}"))
        else:
            out.append((0, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, ordered: bool = False) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, folder)
    assert scols == dcols, (scols, dcols)
    s = [tuple(_norm(v) for v in r) for r in srows]
    d = [tuple(_norm(v) for v in r) for r in drows]
    assert len(s) == len(d), (len(s), len(d))
    if not ordered:
        s, d = sorted(s, key=_sort_key), sorted(d, key=_sort_key)
    for i, (a, b) in enumerate(zip(s, d)):
        assert len(a) == len(b)
        assert all(_close(x, y) for x, y in zip(a, b)), (i, a, b)
