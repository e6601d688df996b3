"""Report periods: the five presets of the dashboard, resolved for an as-of date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Each preset as a calendar unit and how many units it lies from the current one.
CALENDAR = {
    "this_week": ("week", 0),
    "last_week": ("week", -1),
    "this_month": ("month", 0),
    "last_month": ("month", -1),
    "year_to_date": ("year", 0),
}
PRESETS = tuple(CALENDAR)


def as_date(value: str | dt.date) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def unit_start(unit: str, day: dt.date, shift: int = 0) -> dt.date:
    """First day of the week (from Monday), month or year that lies ``shift`` units from that of ``day``."""
    if unit == "week":
        return dt.date.fromordinal(day.toordinal() - day.weekday() + 7 * shift)
    months = day.year * 12 + (day.month - 1 if unit == "month" else 0) + shift * (1 if unit == "month" else 12)
    return dt.date(months // 12, months % 12 + 1, 1)


def period_bounds(preset: str, as_of: str | dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of a preset. Weeks and months are whole, even where they end after ``as_of``."""
    if preset not in CALENDAR:
        raise ValueError(f"unknown period {preset!r}; one of {', '.join(PRESETS)}")
    unit, shift = CALENDAR[preset]
    day = as_date(as_of)
    following = unit_start(unit, day, shift + 1)
    return unit_start(unit, day, shift), day if unit == "year" else following - dt.timedelta(days=1)


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal parsed from text, so no time zone of the
    driver process or the session can shift it."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
