"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

Spark's ``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts timestamps that
fall in a daylight-saving gap. These functions avoid that by operating on integer period indexes since the epoch.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    expr,
    floor,
    lit,
    month,
    timestamp_add,
    unix_date,
    unix_timestamp,
    year,
)

from tapmart.functions.expressions import ColumnOrName, as_column, literal

TimeLike = str | dt.date

UNITS = ("second", "minute", "hour", "day", "week", "month", "quarter", "year")
_SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3600}
_MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}

_EPOCH = dt.datetime(1970, 1, 1)
_MONDAY_BEFORE_EPOCH = dt.datetime(1969, 12, 29)


def as_datetime(value: TimeLike | None, zone: str = "UTC") -> dt.datetime:
    """Convert an ISO string, date or datetime to a wall-clock datetime; ``None`` means the current time in ``zone``."""
    if value is None:
        return dt.datetime.now(ZoneInfo(zone)).replace(tzinfo=None)
    return dt.datetime.fromisoformat(str(value))


def wall_time(value: TimeLike | None = None, zone: str = "UTC") -> Column:
    """Return a ``timestamp_ntz`` literal. The clock is read once, so every task and retry sees the same value."""
    return expr(literal(as_datetime(value, zone)))


def today(zone: str = "UTC") -> Column:
    """Return the current date in ``zone``."""
    return wall_time(None, zone).cast("date")


def convert_zone(
    ts: ColumnOrName, target_zone: str, source_zone: str = "UTC"
) -> Column:
    """Convert a wall-clock timestamp from ``source_zone`` to ``target_zone``."""
    return convert_timezone(lit(source_zone), lit(target_zone), ts)


def to_epoch_seconds(ts: ColumnOrName) -> Column:
    """Convert a UTC wall-clock timestamp to Unix epoch seconds, rounded down."""
    ts = as_column(ts).cast("timestamp_ntz")
    truncated_seconds = unix_timestamp(ts)
    was_rounded_up = (ts < wall_time(_EPOCH)) & (
        ts < from_epoch_seconds(truncated_seconds)
    )
    return truncated_seconds - was_rounded_up.cast("long")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC wall-clock timestamp."""
    return period_start(seconds, "second")


def period_number(ts: ColumnOrName, unit: str) -> Column:
    """Return the index, counted from the epoch, of the period containing a date or timestamp. Weeks start on Monday."""
    if _validate_unit(unit) in _SECONDS_PER_UNIT:
        return floor(to_epoch_seconds(ts) / _SECONDS_PER_UNIT[unit])
    day = as_column(ts).cast("date")
    if unit in _MONTHS_PER_UNIT:
        return floor(
            ((year(day) - _EPOCH.year) * 12 + month(day) - 1) / _MONTHS_PER_UNIT[unit]
        )
    epoch_days = unix_date(day).cast("long")
    return epoch_days if unit == "day" else floor((epoch_days + _EPOCH.weekday()) / 7)


def period_start(index: ColumnOrName, unit: str) -> Column:
    """Return the start timestamp for a period index from :func:`period_number`."""
    return add_periods(
        wall_time(_MONDAY_BEFORE_EPOCH if unit == "week" else _EPOCH),
        unit,
        as_column(index),
    )


def truncate(ts: ColumnOrName, unit: str) -> Column:
    """Truncate a date or timestamp to the start of its period."""
    return period_start(period_number(ts, unit), unit)


def add_periods(ts: ColumnOrName, unit: str, count: Column | int) -> Column:
    """Add ``count`` periods to a wall-clock timestamp; ``count`` may be negative."""
    return timestamp_add(
        _validate_unit(unit), lit(count), as_column(ts).cast("timestamp_ntz")
    )


def periods_between(start: ColumnOrName, end: ColumnOrName, unit: str) -> Column:
    """Count the period boundaries crossed from ``start`` to ``end``: 10:00:50 to 10:01:10 is one minute.

    Week boundaries vary by convention, so weeks are counted as complete seven-day spans.
    """
    if unit == "week":
        return (periods_between(start, end, "day") / 7).cast("long")
    return period_number(end, unit) - period_number(start, unit)


def periods_since(
    ts: ColumnOrName,
    unit: str = "day",
    as_of: TimeLike | None = None,
    zone: str = "UTC",
) -> Column:
    """Count the periods from a date or timestamp to ``as_of``, which defaults to the current time in ``zone``."""
    return periods_between(ts, wall_time(as_of, zone), unit)


def nearest_midnight(ts: ColumnOrName) -> Column:
    """Round a timestamp to the nearest midnight; noon rounds up."""
    return add_periods(ts, "hour", 12).cast("date").cast("timestamp_ntz")


def _validate_unit(unit: str) -> str:
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, not {unit!r}.")
    return unit
