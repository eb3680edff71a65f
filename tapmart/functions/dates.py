"""Date parts, day and month names, and period boundaries for ``date`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    ceil,
    date_add,
    date_sub,
    dayofweek,
    dayofyear,
    expr,
    get,
    last_day,
    month,
    trunc,
    weekday,
)

from tapmart.functions.expressions import ColumnOrName, as_column, literal

# Hard-coded in English so that labels do not depend on the system locale.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

SUNDAY = 1
MONDAY = 2


def iso_weekday(day: ColumnOrName) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def weekday_label(iso_number: ColumnOrName, short: bool = True) -> Column:
    """Return the name for an ISO weekday number, e.g. ``Mon`` or ``Monday`` for 1."""
    return _lookup_label(as_column(iso_number), DAY_NAMES, short)


def day_name(day: ColumnOrName, short: bool = True) -> Column:
    """Return the weekday name of a date, e.g. ``Mon`` or ``Monday``."""
    return weekday_label(iso_weekday(day), short)


def month_name(day: ColumnOrName, short: bool = True) -> Column:
    """Return the month name of a date, e.g. ``Apr`` or ``April``."""
    return _lookup_label(month(day), MONTH_NAMES, short)


def _lookup_label(number: Column, names: tuple[str, ...], short: bool) -> Column:
    labels = ", ".join(literal(name[:3] if short else name) for name in names)
    return get(expr(f"array({labels})"), (number - 1).cast("int"))


def week_start(day: ColumnOrName, first_day: int = SUNDAY) -> Column:
    """Return the first day of the week containing ``day``; ``first_day`` ranges from 1 (Sunday) to 7 (Saturday)."""
    return date_sub(day, (dayofweek(day) + (7 - first_day)) % 7)


def week_end(day: ColumnOrName, first_day: int = SUNDAY) -> Column:
    """Return the last day of the week containing ``day``; see :func:`week_start` for ``first_day``."""
    return date_add(week_start(day, first_day), 6)


def week_of_year(day: ColumnOrName) -> Column:
    """Return the week number, counting seven-day periods from 1 January. Use ``F.weekofyear`` for the ISO week."""
    return ceil(dayofyear(day) / 7).cast("int")


def quarter_end(day: ColumnOrName) -> Column:
    """Return the last day of the calendar quarter."""
    return last_day(add_months(trunc(day, "quarter"), 2))


def year_end(day: ColumnOrName) -> Column:
    """Return the last day of the calendar year."""
    return last_day(add_months(trunc(day, "year"), 11))


def weeks_away(day: ColumnOrName, weeks: int) -> Column:
    """Offset ``day`` by ``weeks``, which may be negative, and return the Monday of that week."""
    return week_start(date_add(day, 7 * weeks), MONDAY)


def months_away(day: ColumnOrName, months: int) -> Column:
    """Offset ``day`` by ``months``, which may be negative, and return the first day of that month."""
    return trunc(add_months(day, months), "month")
