"""Compare Spark rows with DuckDB reference rows, tolerating float noise."""

from __future__ import annotations

import math
from datetime import date


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, date):
        return v.isoformat()
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return ("f", float(v))
    return v


def _key(row):
    return tuple(_sortable(x) for x in row)


def _sortable(x):
    if x is None:
        return (0, "")
    if isinstance(x, tuple) and len(x) == 2 and x[0] == "f":
        return (1, "")  # floats do not take part in ordering
    if isinstance(x, tuple):
        return (2, tuple(_sortable(y) for y in x))
    return (3, str(x)) if not isinstance(x, (int, bool)) else (4, x)


def _close(a, b, rel=1e-9, abs_=1e-12):
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "f":
        if not (isinstance(b, tuple) and len(b) == 2 and b[0] == "f"):
            return False
        x, y = a[1], b[1]
        if math.isnan(x) and math.isnan(y):
            return True
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected, rel=1e-9, abs_=1e-12):
    """True when both row lists hold the same rows (as multisets) within tolerance."""
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    if len(g) != len(e):
        return False, f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        if not _close(a, b, rel, abs_):
            return False, f"first difference: {a!r} vs {b!r}"
    return True, ""
