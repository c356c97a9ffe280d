"""Order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9) -> tuple[bool, str]:
    """True when both lists hold the same rows in any order, floats within tolerance."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False, f"widths differ: {x} vs {y}"
        for u, w in zip(x, y):
            if u is None or w is None:
                if not (u is None and w is None):
                    return False, f"{x} vs {y}"
            elif isinstance(u, float) or isinstance(w, float):
                if not math.isclose(float(u), float(w), rel_tol=rel, abs_tol=abs_tol):
                    return False, f"{x} vs {y}"
            elif u != w:
                return False, f"{x} vs {y}"
    return True, ""
