"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

VIEWS = ["issuers", "ticker_lines", "filing_archives", "filing_store", "price_replies"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel):
    if a == b:
        return True
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return False


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_rows, duck_rows, rel=1e-9, label=""):
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} rows vs {len(duck_rows)} expected"
    a = sorted(spark_rows, key=_sort_key)
    b = sorted(duck_rows, key=_sort_key)
    for x, y in zip(a, b):
        assert all(_close(p, q, rel) for p, q in zip(x, y)), f"{label}: {x} != {y}"
