"""Row comparison helpers for tests."""

from __future__ import annotations

import collections
import datetime
import math


def norm(v):
    """Normalize a value so Spark and DuckDB rows compare exactly."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(norm(x) for x in r) for r in rows)
