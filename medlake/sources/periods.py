"""Calendar helpers for month partitions (parameters, not data)."""

from __future__ import annotations

import datetime as dt


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def month_of(value: str | dt.date) -> str:
    """``yyyyMM`` of a date."""
    d = as_date(value)
    return f"{d.year:04d}{d.month:02d}"


def months_between(first: str, last: str) -> list[str]:
    """Every ``yyyyMM`` from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[4:])
    out = []
    while f"{y:04d}{m:02d}" <= last:
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def months_touched(start: str | dt.date, end: str | dt.date) -> list[str]:
    """Months from ``start``'s month to ``end``'s month."""
    return months_between(month_of(start), month_of(end))


def month_bounds(period: str) -> tuple[dt.date, dt.date]:
    """First day of the month and first day of the next month."""
    y, m = int(period[:4]), int(period[4:])
    first = dt.date(y, m, 1)
    nxt = dt.date(y + 1, 1, 1) if m == 12 else dt.date(y, m + 1, 1)
    return first, nxt


def closed_months_before(as_of: str | dt.date, n: int, include_current: bool = False) -> list[str]:
    """The ``n`` calendar months before ``as_of``'s month, plus that month if asked."""
    d = as_date(as_of)
    y, m = d.year, d.month
    out = []
    for _ in range(n):
        y, m = (y - 1, 12) if m == 1 else (y, m - 1)
        out.append(f"{y:04d}{m:02d}")
    out.reverse()
    if include_current:
        out.append(month_of(d))
    return out
