"""Tests for date spines, the date dimension and fiscal calendars."""

from __future__ import annotations

import datetime as dt

import pytest

from tapmart.operators.calendars import date_dimension
from tapmart.operators.fiscal import FiscalCalendar
from tapmart.operators.spines import (
    dense_series,
    number_series,
    period_spine,
    recent_spine,
)
from tests.builders import at, day, values
from tests.comparison import assert_rows_equal


def test_number_series(spark):
    assert values(number_series(spark, 3), "generated_number") == [1, 2, 3]
    with pytest.raises(ValueError):
        number_series(spark, 0)


def test_period_spine_excludes_end_date(spark):
    months_df = period_spine(spark, "month", "2024-01-31", "2024-04-01")
    assert values(months_df, "date_month") == [
        at("2024-01-31"),
        at("2024-02-29"),
        at("2024-03-31"),
    ]
    assert (
        period_spine(spark, "hour", "2023-03-12", "2023-03-13").distinct().count() == 24
    )
    assert period_spine(spark, "day", "2023-04-02", "2023-04-01").isEmpty()


def test_recent_spine_includes_as_of_date(spark):
    days = values(recent_spine(spark, "day", 2, as_of="2023-04-10 15:00"), "date_day")
    assert days == [at("2023-04-08"), at("2023-04-09"), at("2023-04-10")]


def test_dense_series_includes_groups_with_null_keys_or_timestamps(table):
    df = table(
        "g string, t timestamp_ntz",
        (None, "2023-04-04 10:00"),
        (None, "2023-03-31"),
        ("a", None),
    )
    assert_rows_equal(
        dense_series(
            df,
            "t",
            "day",
            "2023-04-01",
            "2023-04-05",
            {"n": "count(1)"},
            by="g",
            every=2,
        ),
        [
            (None, at("2023-04-01"), 1, 0),
            (None, at("2023-04-03"), 2, 1),
            ("a", at("2023-04-01"), 1, 0),
            ("a", at("2023-04-03"), 2, 0),
        ],
    )


def test_long_dense_series_has_one_row_per_period(table):
    df = table("g int, t timestamp_ntz", (1, "2023-04-07 23:59:30"))
    series_df = dense_series(
        df, "t", "minute", "2023-04-01", "2023-04-08", {"n": "count(1)"}, by="g"
    )
    assert_rows_equal(
        series_df.select("period_number", "n"),
        [(minute, int(minute == 10080)) for minute in range(1, 10081)],
    )


def test_date_dimension_handles_leap_day(spark):
    dimension_df = date_dimension(
        period_spine(spark, "day", "2024-02-29", "2024-03-01")
    )
    (leap_day,) = dimension_df.collect()
    assert len(dimension_df.columns) == 36
    assert leap_day.prior_year_date_day == day("2023-02-28")
    assert leap_day.prior_year_over_year_date_day == day("2023-03-02")
    assert (leap_day.week_start_date, leap_day.iso_week_start_date) == (
        day("2024-02-25"),
        day("2024-02-26"),
    )
    assert (
        leap_day.day_of_week,
        leap_day.day_of_week_iso,
        leap_day.day_of_week_name,
    ) == (5, 4, "Thursday")


@pytest.mark.parametrize(
    "month, first_weekday, shift",
    [(12, 1, 1), (1, 1, 1), (2, 2, 0), (6, 7, 0), (9, 4, 1)],
)
def test_fiscal_years_match_brute_force_nearest_week_end(
    spark, month, first_weekday, shift
):
    def find_year_end(year: int) -> dt.date:
        month_end = dt.date(year + month // 12, month % 12 + 1, 1) - dt.timedelta(1)
        candidates = (month_end + dt.timedelta(offset) for offset in range(-3, 4))
        return next(
            end
            for end in candidates
            if (end + dt.timedelta(1)).isoweekday() % 7 + 1 == first_weekday
        )

    expected = []
    for year in range(2011, 2025):
        start, end = find_year_end(year - 1) + dt.timedelta(1), find_year_end(year)
        elapsed_days = range((end - start).days + 1)
        expected += [
            (start + dt.timedelta(n), year - shift, start, end, n // 7 + 1)
            for n in elapsed_days
        ]

    days_df = period_spine(spark, "day", "2010-01-01", "2025-01-01").selectExpr(
        "date(date_day) AS date_day"
    )
    result_df = (
        FiscalCalendar(month, first_weekday, shift)
        .year_dates(days_df)
        .drop("week_start_date", "week_end_date")
    )
    assert_rows_equal(result_df, [row for row in expected if row[0].year < 2025])


def test_week_53_extends_last_fiscal_period(spark):
    spine_df = period_spine(spark, "week", "2023-01-29", "2024-02-04")
    weeks_df = FiscalCalendar(year_end_month=1).with_periods(spine_df, "date_week")
    assert set(values(weeks_df, "fiscal_year_number")) == {2023}
    period_lengths_df = weeks_df.groupBy("fiscal_period_number").max(
        "fiscal_week_of_period"
    )
    assert_rows_equal(
        period_lengths_df, enumerate([4, 5, 4, 4, 5, 4, 4, 5, 4, 4, 5, 5], 1)
    )
