"""Enrich staged trips with time, duration, distance and completeness columns, none of which needs a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tapmart.functions.geo import haversine
from tapmart.functions.numeric import round_half_away
from tapmart.functions.timestamps import periods_between
from tapmart.operators.lookup import lookup_join

COORDINATES = ("tap_in_lat", "tap_in_lon", "tap_out_lat", "tap_out_lon")


def enrich_trips(transactions: DataFrame, stops: DataFrame | None = None) -> DataFrame:
    """Build the enriched trips table that feeds the marts.

    Distances come from each trip's own coordinates, so no join is needed. Pass ``stops`` to also add the
    boarding stop's reference coordinates.
    """
    trips = with_distance(with_duration(with_time_slot(transactions))).selectExpr(
        "*",
        "has_tap_out AND tap_in_lat IS NOT NULL AND tap_out_lat IS NOT NULL AS is_complete_trip",
    )
    return trips if stops is None else with_listed_coordinates(trips, stops)


def with_time_slot(trips: DataFrame) -> DataFrame:
    """Add the date, hour and weekday (Monday is 1) of the tap-in."""
    return trips.selectExpr(
        "*",
        "date(tap_in_time) AS trip_date",
        "bigint(hour(tap_in_time)) AS hour_of_day",
        "weekday(date(tap_in_time)) + 1L AS day_of_week",
    )


def duration_minutes(has_tap_out: Column) -> Column:
    """Return the number of minute boundaries between tap-in and tap-out, or null if there is no exit stop."""
    return when(has_tap_out, periods_between("tap_in_time", "tap_out_time", "minute"))


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration_min``. Negative durations are kept so that data quality checks can flag them."""
    return trips.withColumn("duration_min", duration_minutes(col("has_tap_out")))


def with_distance(trips: DataFrame) -> DataFrame:
    """Add ``distance_km``, the great-circle distance to the nearest metre, or null if there is no exit stop."""
    # Round in a separate step to avoid duplicating the haversine expression in the plan.
    unrounded = trips.withColumn(
        "distance_km", when(col("has_tap_out"), haversine(*COORDINATES))
    )
    return unrounded.withColumn("distance_km", round_half_away("distance_km", 3))


def with_listed_coordinates(
    trips: DataFrame, stops: DataFrame, stop_column: str = "tap_in_stop_id"
) -> DataFrame:
    """Add ``stop_lat`` and ``stop_lon`` from the stop reference table; both are null for unmatched stops."""
    stop_coords = stops.selectExpr(
        f"stop_id AS {stop_column}", "lat AS stop_lat", "lon AS stop_lon"
    )
    return lookup_join(trips, stop_coords, stop_column).select(
        *trips.columns, "stop_lat", "stop_lon"
    )
