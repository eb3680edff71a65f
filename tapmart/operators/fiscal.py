"""A 52/53-week fiscal calendar with 4-5-4 periods.

A fiscal year ends on the week-ending date nearest to the end of its closing month, so a week belongs to the
closing year if and only if its midpoint is not after that month. Every attribute can therefore be derived
from the date alone, and fact rows are labelled without a join or a window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    datediff,
    last_day,
    lit,
    make_date,
    month,
    year,
)

from tapmart.functions import dates

# Weeks in each of the twelve periods. The last period includes week 53 when there is one.
_WEEKS_PER_PERIOD = (4, 5, 4, 4, 5, 4, 4, 5, 4, 4, 5, 5)


@dataclass(frozen=True)
class FiscalCalendar:
    """A fiscal calendar definition. ``week_start_day`` ranges from 1 (Sunday) to 7 (Saturday).

    A fiscal year is numbered by the calendar year of its closing month, minus ``shift_year``.
    """

    year_end_month: int = 12
    week_start_day: int = dates.SUNDAY
    shift_year: int = 1

    def __post_init__(self) -> None:
        if not (1 <= self.year_end_month <= 12 and 1 <= self.week_start_day <= 7):
            raise ValueError(
                "year_end_month must be 1 to 12 and week_start_day 1 to 7."
            )

    def with_weeks(self, df: DataFrame, column: str) -> DataFrame:
        """Add the fiscal year and week, with their start and end dates, for a date or local timestamp."""
        weeks = df.withColumn(
            "week_start_date",
            dates.week_start(col(column).cast("date"), self.week_start_day),
        )
        week_midpoint = date_add("week_start_date", 3)
        closing_year = year(add_months(week_midpoint, 12 - self.year_end_month))
        year_start = date_add(self._year_end(closing_year - 1), 1)
        return weeks.withColumns(
            {
                "week_end_date": date_add("week_start_date", 6),
                "fiscal_year_number": closing_year - self.shift_year,
                "fiscal_year_start_date": year_start,
                "fiscal_year_end_date": self._year_end(closing_year),
                "fiscal_week_of_year": (
                    datediff("week_start_date", year_start) / 7
                ).cast("int")
                + 1,
            }
        )

    def with_periods(self, df: DataFrame, column: str) -> DataFrame:
        """Add the :meth:`with_weeks` columns, plus the fiscal quarter, period and week of period."""
        return _with_fiscal_periods(self.with_weeks(df, column))

    def year_dates(self, date_spine: DataFrame) -> DataFrame:
        """Return the fiscal year and week for each ``date_day`` in a date spine.

        A year is included only if the spine reaches both its closing month and that of the previous year.
        """
        closing_month_days = date_spine.filter(month("date_day") == self.year_end_month)
        years = closing_month_days.selectExpr(
            f"year(date_day) - {self.shift_year} AS number"
        )
        min_year, max_year = (
            years.agg(agg_func("number")).scalar() for agg_func in (F.min, F.max)
        )
        return (
            self.with_weeks(date_spine, "date_day")
            .filter(col("fiscal_year_number").between(min_year + 1, max_year))
            .select(
                "date_day",
                "fiscal_year_number",
                "fiscal_year_start_date",
                "fiscal_year_end_date",
                "week_start_date",
                "week_end_date",
                "fiscal_week_of_year",
            )
        )

    def period_dates(self, date_spine: DataFrame) -> DataFrame:
        """Return the :meth:`year_dates` rows with their fiscal quarter and period."""
        return _with_fiscal_periods(self.year_dates(date_spine))

    def _year_end(self, closing_year: Column) -> Column:
        month_end = last_day(make_date(closing_year, lit(self.year_end_month), lit(1)))
        return dates.week_end(date_sub(month_end, 3), self.week_start_day)


def _with_fiscal_periods(weeks: DataFrame) -> DataFrame:
    layout = [
        (period, week)
        for period, length in enumerate(_WEEKS_PER_PERIOD, 1)
        for week in range(1, length + 1)
    ]
    period_numbers, weeks_of_period = zip(*layout)
    return weeks.selectExpr(
        "*",
        f"element_at(array{period_numbers}, fiscal_week_of_year) AS fiscal_period_number",
        f"element_at(array{weeks_of_period}, fiscal_week_of_year) AS fiscal_week_of_period",
        "int((fiscal_period_number + 2) DIV 3) AS fiscal_quarter_number",
        "(fiscal_period_number - 1) % 3 + 1 AS fiscal_period_of_quarter",
    )
