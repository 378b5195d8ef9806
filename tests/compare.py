"""Row-multiset comparison of a Spark result with a DuckDB result, floats with tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((1, repr(v)))
    return out


def _same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def normalize(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def diff_rows(actual, expected, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists; empty when they match as multisets (or sequences)."""
    a = normalize(actual)
    e = normalize(expected)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            problems.append(f"row {i}: {x!r} != {y!r}")
            if len(problems) >= limit:
                break
    return problems


def same_json(a: str | None, b: str | None) -> bool:
    """True when two JSON texts hold the same value."""
    if a is None or b is None:
        return a is None and b is None
    return json.loads(a) == json.loads(b)
