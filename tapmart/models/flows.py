"""Passenger flow models: origin-destination flows, corridor transfers and linked journeys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from tapmart.functions.expressions import exprs
from tapmart.functions.timestamps import period_number
from tapmart.operators.graphs import page_rank
from tapmart.operators.ordered import with_next

TRANSFER_MINUTES = 30
JOURNEY_GAP_MINUTES = 90


def origin_destination_matrix(trips: DataFrame) -> DataFrame:
    """Aggregate trips, riders and mean travel time per observed origin-destination stop pair."""
    return (
        trips.filter("tap_in_stop_id IS NOT NULL AND has_tap_out")
        .groupBy(
            *exprs(
                "tap_in_stop_id AS origin_stop_id",
                "tap_out_stop_id AS destination_stop_id",
            )
        )
        .agg(
            *exprs(
                "count(1) AS trip_count", "count(DISTINCT card_id) AS unique_riders"
            ),
            *exprs("avg(duration_min) AS avg_duration_min"),
        )
        .selectExpr(
            "*",
            "trip_count / sum(trip_count) OVER (PARTITION BY origin_stop_id) AS origin_share",
        )
    )


def stop_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each stop's PageRank in the origin-destination graph, with edges weighted by trip count."""
    edges = (
        trips.filter("tap_in_stop_id <> tap_out_stop_id")
        .groupBy(*exprs("tap_in_stop_id AS source", "tap_out_stop_id AS target"))
        .agg(*exprs("count(1) AS weight"))
    )
    return page_rank(edges, damping).toDF(
        "stop_id", "trips_out", "trips_in", "flow_rank"
    )


def corridor_transfers(
    trips: DataFrame, within_minutes: int = TRANSFER_MINUTES
) -> DataFrame:
    """Count transfers per corridor pair, where a card's next tap-in is within ``within_minutes`` of its tap-out."""
    legs = trips.filter("card_id IS NOT NULL AND tap_in_time IS NOT NULL").select(
        "card_id", "tap_in_time", "line_no", "corridor_id", "tap_out_time"
    )
    return (
        with_next(
            legs,
            "card_id",
            ["tap_in_time", "line_no"],
            carry=["tap_in_time", "corridor_id"],
        )
        .selectExpr(
            "*",
            "double(CAST(next.tap_in_time - tap_out_time AS DECIMAL(19, 6))) / 60 AS wait_min",
        )
        .filter(
            f"corridor_id <> next.corridor_id AND wait_min BETWEEN 0 AND {within_minutes}"
        )
        .groupBy(
            *exprs(
                "corridor_id AS from_corridor_id", "next.corridor_id AS to_corridor_id"
            )
        )
        .agg(
            *exprs("count(1) AS transfers", "count(DISTINCT card_id) AS unique_riders"),
            *exprs("avg(wait_min) AS avg_wait_min"),
        )
    )


def single_leg_journeys(trips: DataFrame) -> DataFrame:
    """Convert each trip with a card ID and tap-in time to a single-leg journey for :func:`link_journeys`."""
    return trips.filter("card_id IS NOT NULL AND tap_in_time IS NOT NULL").selectExpr(
        "card_id",
        "tap_in_time AS first_tap_in",
        "tap_in_time AS last_tap_in",
        "1L AS legs",
        "coalesce(pay_amount, 0) AS total_fare",
    )


def link_journeys(
    journeys: DataFrame, gap_minutes: int = JOURNEY_GAP_MINUTES
) -> DataFrame:
    """Sessionize each card's journeys, merging those at most ``gap_minutes`` apart. This is idempotent.

    Journeys that start in the same ``gap_minutes`` time bucket always merge, so they are pre-aggregated. This
    limits the window to a few rows per card and day, even for a heavily skewed card ID.
    """
    agg_exprs = exprs(
        "min(first_tap_in) AS first_tap_in",
        "max(last_tap_in) AS last_tap_in",
        "sum(legs) AS legs",
        "sum(total_fare) AS total_fare",
    )
    time_bucket = floor(period_number("first_tap_in", "minute") / gap_minutes).alias(
        "slot"
    )
    window_prefix = (
        "PARTITION BY card_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    is_new_journey = f"first_tap_in > reached + INTERVAL {gap_minutes} MINUTES"
    return (
        journeys.groupBy("card_id", time_bucket)
        .agg(*agg_exprs)
        .selectExpr(
            "*", f"max(last_tap_in) OVER ({window_prefix} 1 PRECEDING) AS reached"
        )
        .selectExpr(
            "*",
            f"count_if({is_new_journey}) OVER ({window_prefix} CURRENT ROW) AS journey",
        )
        .groupBy("card_id", "journey")
        .agg(*agg_exprs)
        .drop("journey")
    )
