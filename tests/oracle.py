"""Compare a Spark DataFrame with the rows of a DuckDB query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("vehicle_listings", "scoring_requests", "request_sales", "listing_csv_lines", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(spark_df, con, sql, digits=6):
    got = rows_of(spark_df, digits)
    want = sql_rows(con, sql, digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert _approx_row(a, b), f"row {i}: {a} != {b}"


def _approx_row(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
