"""Order-insensitive comparison of query results with a numeric tolerance."""

from __future__ import annotations

import datetime as dt
import math

REL_TOL = 1e-7
ABS_TOL = 1e-9


def _canon(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return _canon(value.item())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, int) and not isinstance(value, bool):
        return float(value)
    return value


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def canonical_rows(rows) -> list[tuple]:
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=_key)


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def differences(left, right, limit: int = 5) -> list[str]:
    """Human-readable differences between two row collections (empty when equal)."""
    a, b = canonical_rows(left), canonical_rows(right)
    if len(a) != len(b):
        return [f"row counts differ: {len(a)} vs {len(b)}"]
    out = []
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(same(x, y) for x, y in zip(ra, rb)):
            out.append(f"{ra} != {rb}")
            if len(out) >= limit:
                break
    return out
