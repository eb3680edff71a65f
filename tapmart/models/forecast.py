"""Forecast hourly trips from each corridor's weekly seasonality.

There are three day types: workdays, Saturdays and Sundays. For each slot (day type and hour), a corridor's
baseline is its overall share of the network's trips in that slot. The baseline is then scaled by the ratio of
observed to expected trips, with a Gamma prior that shrinks the ratio towards 1 for small samples. High-volume
corridors therefore follow their own profile, while low-volume corridors stay close to the network's.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame

from tapmart.functions.expressions import exprs, literal
from tapmart.operators.spines import dense_series
from tapmart.runtime import materialize

# Day type for each day of the week, starting on Monday.
_DAY_TYPES = (0, 0, 0, 0, 0, 1, 2)
_SLOT_COUNT = 24 * len(set(_DAY_TYPES))

# Strength of the network-wide prior, as a pseudocount of trips.
_PRIOR_TRIPS = 3


def _slot(time_column: str) -> str:
    return f"array{_DAY_TYPES}[weekday(date({time_column}))] * 24 + hour({time_column})"


def fit_demand_profile(
    trips: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Estimate ``predicted_trips`` per corridor and ``slot``, training only on ``[start_date, end_date)``."""
    days = [
        start_date + dt.timedelta(offset)
        for offset in range((end_date - start_date).days)
    ]
    if len(days) < 7:
        raise ValueError("Learning a weekly rhythm takes at least seven days.")
    day_type_counts = tuple(
        count
        for _, count in sorted(
            Counter(_DAY_TYPES[day.weekday()] for day in days).items()
        )
    )
    start, end = (
        literal(dt.datetime.combine(day, dt.time())) for day in (start_date, end_date)
    )
    observed = materialize(
        trips.filter(f"tap_in_time >= {start} AND tap_in_time < {end}")
        .groupBy(*exprs("corridor_id", f"{_slot('tap_in_time')} AS slot"))
        .agg(*exprs("count(1) AS trips"))
    )
    # There is only one row per slot, so the unpartitioned window is cheap.
    network_shares = (
        observed.groupBy("slot")
        .agg(*exprs("sum(trips) AS trips"))
        .selectExpr("slot", "trips / sum(trips) OVER () AS slot_share")
    )
    return (
        observed.groupBy("corridor_id")
        .agg(*exprs("sum(trips) AS corridor_trips"))
        .selectExpr("*", f"explode(sequence(0, {_SLOT_COUNT - 1})) AS slot")
        .join(observed, ["corridor_id", "slot"], "left")
        .join(network_shares, "slot", "left")
        .selectExpr(
            "corridor_id",
            "slot",
            "corridor_trips * coalesce(slot_share, 0) AS expected",
            f"(coalesce(trips, 0) + {_PRIOR_TRIPS}) / (expected + {_PRIOR_TRIPS}) AS scale",
            f"expected * scale / array{day_type_counts}[int(slot / 24)] AS predicted_trips",
        )
        .drop("expected", "scale")
    )


def forecast_demand(
    trips: DataFrame, train_from: dt.date, forecast_from: dt.date, horizon_days: int = 7
) -> DataFrame:
    """Return hourly predicted and actual trips over the forecast horizon for each corridor seen in training."""
    demand_profile = fit_demand_profile(trips, train_from, forecast_from)
    end = forecast_from + dt.timedelta(horizon_days)
    hours = dense_series(
        trips,
        "tap_in_time",
        "hour",
        forecast_from,
        end,
        {"actual_trips": "count(1)"},
        "corridor_id",
    )
    return (
        hours.selectExpr("*", f"{_slot('period_start')} AS slot")
        .join(demand_profile, ["corridor_id", "slot"])
        .selectExpr(
            "corridor_id",
            "period_start AS hour_start",
            "actual_trips",
            "predicted_trips",
        )
    )
