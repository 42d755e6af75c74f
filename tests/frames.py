"""Comparing a Spark result with an expected pandas frame, order-free and float-tolerant."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


class Table:
    """Column names and rows as plain Python values (None for null, float NaN kept)."""

    def __init__(self, columns, rows):
        self.columns = list(columns)
        self.rows = [tuple(r) for r in rows]


def spark_table(df) -> Table:
    return Table(df.columns, [tuple(r) for r in df.collect()])


def duck_table(cursor) -> Table:
    cols = [d[0] for d in cursor.description]
    return Table(cols, cursor.fetchall())


def rows_of(t: Table, columns) -> list[tuple]:
    idx = [t.columns.index(c) for c in columns]
    return [tuple(_norm_value(r[i]) for i in idx) for r in t.rows]


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, 0))
        elif v == "NaN":
            key.append((2, 0))
        elif isinstance(v, float):
            key.append((1, round(v, 12)))
        else:
            key.append((1, str(v)))
    return key


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(actual: Table, expected: Table, columns=None, key=None, rel=1e-9, abs_=1e-9):
    """Same multiset of rows; floats compared with tolerance. ``key`` columns sort both sides."""
    columns = list(columns or expected.columns)
    missing = [c for c in columns if c not in actual.columns]
    assert not missing, f"columns missing from the result: {missing}"
    a, e = rows_of(actual, columns), rows_of(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != expected {len(e)}"
    idx = ([columns.index(k) for k in key] if key else []) + list(range(len(columns)))
    a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    e.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y, rel, abs_), f"column {c}: {x!r} != {y!r}\nrow {ra}\nexpected {re_}"
