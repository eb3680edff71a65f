"""Calendar attributes for date columns, and the date dimension."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    date_sub,
    dayofmonth,
    dayofweek,
    dayofyear,
    last_day,
    month,
    quarter,
    trunc,
    weekofyear,
    when,
    year,
)

from tapmart.functions import dates
from tapmart.functions.timestamps import TimeLike, as_datetime, periods_since, wall_time

# A 52-week offset preserves the weekday, which keeps weeks comparable year over year.
_COMPARABLE_YEAR_DAYS = 364
_PERIOD_TAGS = {"last": -1, "this": 0, "next": 1}


def with_calendar_parts(df: DataFrame, column: str) -> DataFrame:
    """Add date parts, English day and month names, and standard and ISO weeks for a date or local timestamp."""
    day = col(column).cast("date")
    return df.withColumns(
        {
            "year_number": year(day),
            "quarter_of_year": quarter(day),
            "month_of_year": month(day),
            "day_of_month": dayofmonth(day),
            "day_of_year": dayofyear(day),
            "day_of_week": dayofweek(day),
            "day_of_week_iso": dates.iso_weekday(day),
            "day_name": dates.day_name(day, short=False),
            "day_name_short": dates.day_name(day),
            "month_name": dates.month_name(day, short=False),
            "month_name_short": dates.month_name(day),
            "week_start": dates.week_start(day),
            "week_end": dates.week_end(day),
            "week_of_year": dates.week_of_year(day),
            "iso_week_start": dates.week_start(day, dates.MONDAY),
            "iso_week_end": dates.week_end(day, dates.MONDAY),
            "iso_week_of_year": weekofyear(day),
        }
    )


def with_relative_periods(
    df: DataFrame, column: str, as_of: TimeLike | None = None, zone: str = "UTC"
) -> DataFrame:
    """Add offset dates, last/this/next tags for the week and month, and the row's age at ``as_of``.

    Weeks start on Monday, and ages count the period boundaries crossed. ``as_of`` defaults to now in ``zone``.
    """
    reference_time = as_datetime(as_of, zone)
    day = col(column).cast("date")
    today = wall_time(reference_time).cast("date")
    month_tag = _period_tag(day, today, dates.months_away)
    tagged_day = when(month_tag.isNotNull(), day)
    return df.withColumns(
        {
            "day_before": date_sub(day, 1),
            "day_after": date_add(day, 1),
            "week_later": date_add(day, 7),
            "week_tag": _period_tag(day, today, dates.weeks_away),
            "month_tag": month_tag,
            "tagged_month_start": trunc(tagged_day, "month"),
            "tagged_month_number": month(tagged_day),
            "tagged_month_name": dates.month_name(tagged_day),
            "age_hours": periods_since(column, "hour", reference_time),
            "age_days": periods_since(column, "day", reference_time),
            "age_months": periods_since(column, "month", reference_time),
        }
    )


def _period_tag(
    day: Column, today: Column, shift_period: Callable[[Column, int], Column]
) -> Column:
    row_period = shift_period(day, 0)
    return coalesce(
        *(
            when(row_period == shift_period(today, n), tag)
            for tag, n in _PERIOD_TAGS.items()
        )
    )


def date_dimension(date_spine: DataFrame, column: str = "date_day") -> DataFrame:
    """Build the 36-column date dimension from a date spine."""
    date_spine = date_spine.selectExpr(f"CAST({column} AS DATE) AS date_day")
    day = col("date_day")
    year_ago = add_months(day, -12)
    same_weekday_year_ago = date_sub(day, _COMPARABLE_YEAR_DAYS)
    return date_spine.withColumns(
        {
            "prior_date_day": date_sub(day, 1),
            "next_date_day": date_add(day, 1),
            "prior_year_date_day": year_ago,
            "prior_year_over_year_date_day": same_weekday_year_ago,
            "day_of_week": dayofweek(day),
            "day_of_week_iso": dates.iso_weekday(day),
            "day_of_week_name": dates.day_name(day, short=False),
            "day_of_week_name_short": dates.day_name(day),
            "day_of_month": dayofmonth(day),
            "day_of_year": dayofyear(day),
            **_week_bounds("week", day, dates.SUNDAY),
            **_week_bounds("prior_year_week", same_weekday_year_ago, dates.SUNDAY),
            "week_of_year": dates.week_of_year(day),
            **_week_bounds("iso_week", day, dates.MONDAY),
            **_week_bounds("prior_year_iso_week", same_weekday_year_ago, dates.MONDAY),
            "iso_week_of_year": weekofyear(day),
            "prior_year_week_of_year": dates.week_of_year(same_weekday_year_ago),
            "prior_year_iso_week_of_year": weekofyear(same_weekday_year_ago),
            "month_of_year": month(day),
            "month_name": dates.month_name(day, short=False),
            "month_name_short": dates.month_name(day),
            **_month_bounds("month", day),
            **_month_bounds("prior_year_month", year_ago),
            "quarter_of_year": quarter(day),
            "quarter_start_date": trunc(day, "quarter"),
            "quarter_end_date": dates.quarter_end(day),
            "year_number": year(day),
            "year_start_date": trunc(day, "year"),
            "year_end_date": dates.year_end(day),
        }
    )


def _week_bounds(prefix: str, day: Column, week_start_day: int) -> dict[str, Column]:
    start = dates.week_start(day, week_start_day)
    return {f"{prefix}_start_date": start, f"{prefix}_end_date": date_add(start, 6)}


def _month_bounds(prefix: str, day: Column) -> dict[str, Column]:
    return {
        f"{prefix}_start_date": trunc(day, "month"),
        f"{prefix}_end_date": last_day(day),
    }
