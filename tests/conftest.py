"""Shared fixtures: one local Spark session and a DuckDB comparison helper."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from threadmill.session import build_session

TABLES = ["machines", "item_master", "item_branch", "routings", "work_reports", "stock_moves",
          "po_receipts", "gl_entries", "portal_users", "click_log", "web_orders",
          "landed_payloads", "po_lines", "org", "payroll", "std_times"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "threadmill-tests", shuffle_partitions=8)
    yield s


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else
                                             f"{float(v):.4f}") for v in row)


def assert_rows_equal(got, want, tol=1e-6):
    got = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b, tol) for a, b in zip(g, w)), f"{g} != {w}"


def assert_matches_sql(df, sql, data_dir, tol=1e-6):
    got = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert names == df.columns, f"columns {df.columns} != {names}"
    assert_rows_equal(got, want, tol)
    return len(got)
