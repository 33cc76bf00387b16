"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def rows_of(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def assert_same_rows(actual, expected, columns, tol=1e-6):
    """Compare two lists of row tuples as multisets with a float tolerance."""
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = []
    for ra, re_ in zip(a, e):
        for col, x, y in zip(columns, ra, re_):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if abs(x - float(y)) > tol * max(1.0, abs(float(y))):
                    bad.append((col, ra, re_))
                    break
            elif x != y and not (isinstance(y, float) and isinstance(x, int) and abs(x - y) <= tol):
                bad.append((col, ra, re_))
                break
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
