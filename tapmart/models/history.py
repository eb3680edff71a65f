"""Conform all export versions to a common trip schema and build the monthly ridership mart across them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapmart.functions.expressions import exprs
from tapmart.operators.union import union_all


def conform_trips(export: DataFrame) -> DataFrame:
    """Map an export's trips to the schema common to all export versions.

    The legacy schema is detected by its ``pay_card_age`` column. It stores age directly and encodes sex as L and P.
    """
    if "pay_card_age" in map(str.lower, export.columns):
        sex = "CASE pay_card_sex WHEN 'L' THEN 'M' WHEN 'P' THEN 'F' ELSE pay_card_sex END"
        age = "pay_card_age"
    else:
        sex = "pay_card_sex"
        age = "year(tap_in_time) - bigint(pay_card_birth_date)"
    return export.filter("corridor_id IS NOT NULL").selectExpr(
        "trans_id AS transaction_id",
        "pay_card_id AS card_id",
        "lower(pay_card_bank) AS card_bank",
        f"{sex} AS card_sex",
        f"bigint({age}) AS age_years",
        "corridor_id",
        "try_cast(rint(direction) AS INT) AS direction",
        "tap_in_stops AS tap_in_stop_id",
        "tap_in_time",
        "tap_out_stops AS tap_out_stop_id",
        "tap_out_time",
        "double(pay_amount) AS pay_amount",
        "date(tap_in_time) AS trip_date",
    )


def monthly_ridership(history: DataFrame) -> DataFrame:
    """Aggregate trips, revenue, mean age and riders per month and corridor.

    ``returning_riders`` used the same corridor in the previous month, and ``new_riders`` have no trips in any
    earlier month. Trips without a timestamp are grouped under a null month, for which both counts are null.
    """
    trips = history.selectExpr("*", "trunc(trip_date, 'month') AS month_start")
    totals = trips.groupBy("month_start", "corridor_id").agg(
        *exprs(
            "count(1) AS total_trips",
            "count_if(card_sex = 'F') AS female_trips",
            "sum(pay_amount) AS total_revenue",
            "avg(age_years) AS avg_age",
        )
    )
    return (
        union_all([totals, _riders(trips)])
        .groupBy("month_start", "corridor_id")
        .agg(
            *exprs(
                *(f"max({name}) AS {name}" for name in totals.columns[2:]),
                "count(card_id) AS unique_riders",
                "if(month_start IS NULL, NULL, count_if(is_returning)) AS returning_riders",
                "if(month_start IS NULL, NULL, count_if(is_new)) AS new_riders",
            )
        )
    )


def _riders(trips: DataFrame) -> DataFrame:
    """Flag new and returning riders per month and corridor.

    Deduplicating first limits each card's window partition to one row per corridor and month, regardless of skew.
    """
    card_activity = (
        trips.filter("card_id IS NOT NULL")
        .select("month_start", "corridor_id", "card_id")
        .distinct()
    )
    lag_expr = "lag((corridor_id, month_start)) OVER (PARTITION BY card_id ORDER BY corridor_id, month_start)"
    return card_activity.selectExpr(
        "*",
        f"{lag_expr} = (corridor_id, add_months(month_start, -1)) AS is_returning",
        "month_start = min(month_start) OVER (PARTITION BY card_id) AS is_new",
    )
