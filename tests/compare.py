"""Comparing result rows as multisets, doubles within a relative tolerance."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, bytearray):
        return ("b", bytes(v))
    return ("v", v)


def _sort_key(row):
    # Doubles are left out of the order, so rounding cannot reorder rows.
    return tuple((k, repr(x)) if k != "f" else ("f", "") for k, x in row)


def _close(a, b, rel):
    if a[0] == "f" or b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        x, y = float(x), float(y)
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual, expected, rel=1e-9):
    """Rows (sequences of values) equal as multisets; doubles compare within ``rel``."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_) and all(_close(x, y, rel) for x, y in zip(ra, re_)), f"{ra} != {re_}"
