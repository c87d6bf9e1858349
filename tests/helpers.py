"""Comparison helpers for test results."""

from __future__ import annotations

import math
from datetime import date, datetime


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 9))
    if isinstance(v, (int, bool)):
        return (1, v)
    if isinstance(v, (datetime, date)):
        return (2, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def normalise(rows, columns):
    """Rows (dicts or Row objects) as sorted tuples over ``columns``."""
    out = []
    for r in rows:
        d = r if isinstance(r, dict) else r.asDict()
        out.append(tuple(d[c] for c in columns))
    return sorted(out, key=lambda t: tuple(_key(v) for v in t))


def same_value(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_same_rows(actual, expected, columns, tol=1e-9):
    a = normalise(actual, columns)
    e = normalise(expected, columns)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(columns, ra, re_):
            assert same_value(x, y, tol), f"row {i} column {c}: {x!r} != {y!r}\n{ra}\n{re_}"
