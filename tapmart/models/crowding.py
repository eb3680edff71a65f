"""Passenger load profiles: the on-board count after each stop of a corridor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapmart.functions.expressions import exprs
from tapmart.functions.timestamps import truncate
from tapmart.operators.ordered import with_running_total
from tapmart.runtime import materialize

_ROUTE_KEY = ("corridor_id", "direction")
_ROUTE_STOP_KEY = (*_ROUTE_KEY, "stop_seq")


def load_profile(trips: DataFrame) -> DataFrame:
    """Compute boardings, alightings and on-board load per corridor, direction and stop sequence number.

    Includes only stops where a valid trip starts or ends. A staged trip is valid if it has direction 0 or 1, a
    tap-in time and an increasing stop sequence. ``stop_id`` is the most frequent id at that sequence number.
    ``peak_hour_start`` is the boarding hour that contributes the most to ``on_board``.

    Trips are scanned once and pre-aggregated by stop and hour, so all later steps scale with the size of the
    timetable rather than the number of riders.
    """
    hourly_counts = materialize(_hourly_stop_counts(trips))
    route_stops = with_running_total(
        _aggregate_route_stops(hourly_counts), _ROUTE_KEY, "stop_seq", "1L"
    ).withColumnRenamed("weight_before", "place")
    return route_stops.join(
        _compute_onboard_loads(hourly_counts, route_stops),
        [*_ROUTE_KEY, "place"],
        "left",
    ).selectExpr(
        *_ROUTE_STOP_KEY,
        "stop_id",
        "boardings",
        "alightings",
        "coalesce(on_board, 0) AS on_board",
        "peak_hour_start",
        "coalesce(peak_on_board, 0) AS peak_on_board",
    )


def _hourly_stop_counts(trips: DataFrame) -> DataFrame:
    valid_trips = trips.filter(
        "direction IN (0, 1) AND tap_in_time IS NOT NULL AND tap_in_seq < tap_out_seq"
    )
    unpivot_expr = "stack(2, tap_in_seq, tap_in_stop_id, true, tap_out_seq, tap_out_stop_id, false)"
    return (
        valid_trips.withColumn("hour_start", truncate("tap_in_time", "hour"))
        .selectExpr(
            *_ROUTE_KEY, "hour_start", f"{unpivot_expr} AS (stop_seq, stop_id, boards)"
        )
        .groupBy(*_ROUTE_STOP_KEY, "stop_id", "hour_start")
        .agg(
            *exprs(
                "count_if(boards) AS boardings", "count_if(NOT boards) AS alightings"
            )
        )
    )


def _aggregate_route_stops(hourly_counts: DataFrame) -> DataFrame:
    totals = exprs("sum(boardings) AS boardings", "sum(alightings) AS alightings")
    most_frequent_id = "min_by(stop_id, (-(boardings + alightings), stop_id)) FILTER (WHERE stop_id IS NOT NULL) AS stop_id"
    return (
        hourly_counts.groupBy(*_ROUTE_STOP_KEY, "stop_id")
        .agg(*totals)
        .groupBy(*_ROUTE_STOP_KEY)
        .agg(*exprs(most_frequent_id), *totals)
    )


def _compute_onboard_loads(
    hourly_counts: DataFrame, route_stops: DataFrame
) -> DataFrame:
    """Compute the total and peak-hour load after each stop, forward-filling each hour's load to its next change.

    The fill uses the dense stop index ``place`` because ``stop_seq`` may have gaps.
    """
    route_window = (
        "OVER (PARTITION BY corridor_id, direction, hour_start ORDER BY place)"
    )
    return (
        hourly_counts.join(
            route_stops.select(*_ROUTE_STOP_KEY, "place"), list(_ROUTE_STOP_KEY)
        )
        .selectExpr(
            "*",
            f"sum(boardings - alightings) {route_window} AS riding",
            f"lead(place) {route_window} AS until",
        )
        .filter("riding > 0 AND until > place")
        .selectExpr(
            *_ROUTE_KEY,
            "hour_start",
            "riding",
            "explode(sequence(place, until - 1)) AS place",
        )
        .groupBy(*_ROUTE_KEY, "place")
        .agg(
            *exprs(
                "sum(riding) AS on_board",
                "min_by(hour_start, (-riding, hour_start)) AS peak_hour_start",
                "max(riding) AS peak_on_board",
            )
        )
    )
