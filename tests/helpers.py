"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb

from fundlytics.plans import advanced, cleaning, eda, jobs, performance, quality, reports
from fundlytics.schemas import TABLE_NAMES

PLAN_MODULES = (cleaning, performance, advanced, reports, eda, quality, jobs)


def plan_function(name: str):
    for module in PLAN_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, round(x, 6) if isinstance(x, float) else x) for x in row)


def close(a, b, rel=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(got, expected, rel=1e-6):
    got = sorted([tuple(_norm(x) for x in r) for r in got], key=_key)
    expected = sorted([tuple(_norm(x) for x in r) for r in expected], key=_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(close(x, y, rel) for x, y in zip(g, e)), f"{g} != {e}"
