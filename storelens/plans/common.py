"""Parameter handling shared by the query plans."""

from __future__ import annotations

import datetime as dt

DEFAULT_DAY = "2026-12-15"


def as_date(day: str | dt.date) -> dt.date:
    """Parse a yyyy-MM-dd day parameter, raising ValueError on anything else."""
    if isinstance(day, dt.date):
        return day
    try:
        return dt.date.fromisoformat(day)
    except (TypeError, ValueError) as exc:
        raise ValueError(f"day must be yyyy-MM-dd, got {day!r}") from exc


def utc_midnight(day: dt.date) -> dt.datetime:
    """The UTC instant at which a day starts."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def at_least(name: str, value: int, low: int) -> int:
    """Check an integer parameter's lower bound, raising ValueError when it is not met."""
    if not isinstance(value, int) or value < low:
        raise ValueError(f"{name} must be an integer of at least {low}, got {value!r}")
    return value
