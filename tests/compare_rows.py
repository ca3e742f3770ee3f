"""Comparing query results as multisets of normalized rows."""

import math
from datetime import datetime, timezone
from decimal import Decimal


def norm(v):
    """A comparable form of a cell: NaN as a marker, zoned times as naive UTC, -0.0 as 0.0."""
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v + 0.0
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)
