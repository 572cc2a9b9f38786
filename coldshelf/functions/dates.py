"""Date and cutoff helpers. The current date is always passed in, never read from the system clock."""

from __future__ import annotations

import calendar
from datetime import date, datetime, timezone

_MONTHS_PER_UNIT = {"MONTH": 1, "YEAR": 12}


def cutoff_date(today: date, amount: int | None, unit: str) -> date | None:
    """Subtract a ``DAY``, ``MONTH`` or ``YEAR`` interval from ``today``.

    Return None for an unknown unit or a missing amount. The day is clamped to the end of the target month.
    """
    if amount is None:
        return None
    if unit == "DAY":
        return date.fromordinal(
            min(max(today.toordinal() - amount, 1), date.max.toordinal())
        )
    if unit not in _MONTHS_PER_UNIT:
        return None
    year, month = divmod(
        today.year * 12 + today.month - 1 - amount * _MONTHS_PER_UNIT[unit], 12
    )
    if not date.min.year <= year <= date.max.year:
        return date.min if amount > 0 else date.max
    return date(
        year, month + 1, min(today.day, calendar.monthrange(year, month + 1)[1])
    )


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return (
        timestamp.replace(tzinfo=timezone.utc)
        if timestamp.tzinfo is None
        else timestamp.astimezone(timezone.utc)
    )


def truncate_to_month(expr: str) -> str:
    """Truncate a date or timestamp expression to the first day of its month."""
    return f"trunc(CAST({expr} AS date), 'month')"
