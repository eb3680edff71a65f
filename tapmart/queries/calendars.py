"""Queries for calendars, fiscal periods, time zones and dense time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tapmart.functions import dates
from tapmart.functions.expressions import exprs
from tapmart.functions.timestamps import (
    TimeLike,
    convert_zone,
    from_epoch_seconds,
    nearest_midnight,
    to_epoch_seconds,
)
from tapmart.operators import calendars
from tapmart.operators.fiscal import FiscalCalendar
from tapmart.operators.spines import full_year_date_spine, dense_series
from tapmart.queries.layers import staged_trips
from tapmart.sources.inputs import read_table

NETWORK_ZONE = "+07:00"

# 2100-01-01; a send time after this or before 1970 indicates a faulty clock.
_LATEST_PLAUSIBLE_EPOCH = 4_102_444_800


def _order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate")


def _order_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_year_date_spine(_order_dates(spark, data_dir), "o_orderdate")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar attributes of each order's date."""
    return calendars.with_calendar_parts(
        _order_dates(spark, data_dir), "o_orderdate"
    ).drop("o_orderdate")


def relative_periods(
    spark: SparkSession, data_dir: str, as_of: TimeLike = "1998-01-01 09:30:00"
) -> DataFrame:
    """Return each order's week, month and age relative to ``as_of``."""
    return calendars.with_relative_periods(
        _order_dates(spark, data_dir), "o_orderdate", as_of
    ).drop("o_orderdate")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension covering all years with orders."""
    return calendars.date_dimension(_order_calendar(spark, data_dir))


def fiscal_year_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the order date spine to fiscal years ending on the Saturday nearest 31 December."""
    return FiscalCalendar().year_dates(_order_calendar(spark, data_dir))


def fiscal_period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the order date spine to the 4-5-4 periods of a fiscal year ending in January."""
    calendar_df = FiscalCalendar(year_end_month=1).with_periods(
        _order_calendar(spark, data_dir), "date_day"
    )
    leading_cols = [
        "date_day",
        "fiscal_year_number",
        "fiscal_year_start_date",
        "fiscal_year_end_date",
    ]
    return calendar_df.select(
        *leading_cols,
        *(name for name in calendar_df.columns if name not in leading_cols),
    )


def fiscal_period_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by week, then add the 4-5-4 periods of a fiscal year ending in January."""
    weekly_df = (
        read_table(spark, data_dir, "orders")
        .filter("o_orderdate IS NOT NULL")
        .groupBy(dates.week_start(col("o_orderdate").cast("date")).alias("week"))
        .agg(*exprs("count(1) AS order_count", "sum(o_totalprice) AS revenue"))
    )
    fiscal_weeks_df = FiscalCalendar(year_end_month=1).with_periods(weekly_df, "week")
    return fiscal_weeks_df.select(
        "fiscal_year_number",
        "fiscal_week_of_year",
        "week_start_date",
        "fiscal_quarter_number",
        "fiscal_period_number",
        "fiscal_period_of_quarter",
        "fiscal_week_of_period",
        "order_count",
        "revenue",
    )


def event_time_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delivery's send time to three time zones, and its tap-in to epoch seconds and nearest midnight."""
    epoch = col("sent_epoch")
    sent_utc = from_epoch_seconds(
        when(epoch.between(0, _LATEST_PLAUSIBLE_EPOCH), epoch)
    )
    return read_table(spark, data_dir, "taps_feed").select(
        "delivery_no",
        sent_utc.alias("sent_utc"),
        convert_zone(sent_utc, NETWORK_ZONE).alias("sent_local"),
        convert_zone(sent_utc, "America/Los_Angeles").alias("sent_pacific"),
        to_epoch_seconds(convert_zone("tap_in_time", "UTC", NETWORK_ZONE)).alias(
            "tap_in_epoch"
        ),
        nearest_midnight("tap_in_time").alias("nearest_midnight"),
    )


def dense_hourly_ridership(
    spark: SparkSession,
    data_dir: str,
    start: TimeLike = "2023-04-01",
    end: TimeLike = "2023-05-01",
) -> DataFrame:
    """Aggregate trips and revenue per corridor and hour in ``[start, end)``, zero-filling hours without trips."""
    measures = {"trip_count": "count(1)", "revenue": "sum(pay_amount)"}
    hourly_df = dense_series(
        staged_trips(spark, data_dir),
        "tap_in_time",
        "hour",
        start,
        end,
        measures,
        "corridor_id",
    )
    return hourly_df.withColumnsRenamed(
        {"period_start": "hour_start", "period_number": "hour_number"}
    )
