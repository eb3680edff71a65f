"""The four data marts built from the enriched trips."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    greatest,
    least,
    zeroifnull,
)

from tapmart.functions.expressions import exprs
from tapmart.functions.numeric import min_max_score, round_half_away
from tapmart.operators.union import union_all
from tapmart.runtime import materialize

_DAY_KEY = ("trip_date", "corridor_id")
_CORRIDOR_KEY = ("corridor_id",)
_SLOT_KEY = ("corridor_id", "day_of_week", "hour_of_day")
_GRAINS = {_DAY_KEY: "day", _CORRIDOR_KEY: "corridor", _SLOT_KEY: "slot"}

_SUBTOTALS = {
    "trips": "count(1)",
    "tapped_out": "count_if(has_tap_out)",
    "complete": "count_if(is_complete_trip)",
    "revenue": "sum(pay_amount)",
    "fares": "count(pay_amount)",
    # Summing whole metres avoids floating-point error, so the mean does not depend on row order.
    "metres": "sum(rint(distance_km * 1000))",
    "measured": "count(distance_km)",
    "minutes": "sum(duration_min)",
    "timed": "count(duration_min)",
}


class SharedAggregates:
    """Pre-aggregated input shared by the three corridor marts, reducing six scans of the enriched trips to two.

    The aggregates are materialized on first use. Their size scales with corridors and hours, not with trip count.
    """

    def __init__(self, trips: DataFrame) -> None:
        self._trips = trips
        self._totals: DataFrame | None = None
        self._lock = threading.Lock()

    def build(self, mart: Mart) -> DataFrame:
        """Build ``mart`` from the shared aggregates if they support its grain, otherwise from the trips."""
        return mart.build(self if mart.key in _GRAINS else self._trips)

    def per(self, keys: Sequence[str]) -> DataFrame:
        """Return the union of the subtotals per corridor and hour and the ``riders`` counts per ``keys``."""
        with self._lock:
            if self._totals is None:
                hourly = _aggregate_subtotals(
                    self._trips,
                    [*_SLOT_KEY, "trip_date", "corridor_name"],
                    list(_SUBTOTALS),
                )
                self._totals = materialize(union_all([hourly, self._riders()]))
        return self._totals.filter(f"grain IS NULL OR grain = '{_GRAINS[tuple(keys)]}'")

    def _riders(self) -> DataFrame:
        """Count distinct riders at all three grains, sharing one shuffle of the trips.

        Per-card state is limited to its distinct dates and at most 168 slots, regardless of its trip count.
        """
        card_activity = (
            self._trips.groupBy("corridor_id", "card_id")
            .agg(
                *exprs(
                    "collect_set(unix_date(trip_date)) AS days",
                    "collect_set(int(24 * day_of_week + hour_of_day)) AS slots",
                    "any(trip_date IS NULL) AS undated",
                )
            )
            .selectExpr(
                "*",
                "stack(3, 'day', days, 'slot', slots, 'corridor', array(0)) AS (grain, marks)",
            )
        )
        grain_keys_expr = (
            "if(undated AND grain <> 'corridor', concat(marks, array(NULL)), marks)"
        )
        return (
            card_activity.selectExpr(
                "corridor_id", "card_id", "grain", f"explode({grain_keys_expr}) AS mark"
            )
            .groupBy("corridor_id", "grain", "mark")
            .agg(*exprs("count(card_id) AS riders"))
            .selectExpr(
                "* EXCEPT (mark)",
                "if(grain = 'day', date_from_unix_date(mark), NULL) AS trip_date",
                "if(grain = 'slot', mark div 24, NULL) AS day_of_week",
                "if(grain = 'slot', mark % 24L, NULL) AS hour_of_day",
            )
        )


def _aggregate_subtotals(
    trips: DataFrame, by: Sequence[str], subtotals: Sequence[str]
) -> DataFrame:
    return trips.groupBy(*by).agg(
        *exprs(*(f"{_SUBTOTALS[name]} AS {name}" for name in subtotals))
    )


def _roll_up(
    trips: DataFrame | SharedAggregates,
    keys: Sequence[str],
    detail: Sequence[str],
    subtotals: Sequence[str],
    measures: Sequence[str],
    window_key: str | None = None,
) -> DataFrame:
    """Compute ``measures`` per ``keys`` from ``riders`` counts and ``subtotals`` grouped by ``keys`` and ``detail``.

    A single aggregation would be slow: ``max`` on a string column forces a sort aggregation over all trips,
    and a second distinct count expands the rows. Instead, low-cardinality ``detail`` columns are added to the
    grouping keys and riders are counted separately, so both scans use hash aggregation. The only large shuffle
    is of distinct (key, card) pairs, where the card ID distributes skewed keys across tasks.

    ``window_key`` repartitions the data for a downstream window function, avoiding an extra shuffle.
    """
    if isinstance(trips, SharedAggregates):
        partial_aggs = trips.per(keys)
    else:
        rider_counts = trips.groupBy(*keys).agg(
            *exprs("count(DISTINCT card_id) AS riders")
        )
        partial_aggs = union_all(
            [
                _aggregate_subtotals(trips, [*keys, *detail], ["trips", *subtotals]),
                rider_counts,
            ]
        )
    return (
        (partial_aggs.repartition(window_key) if window_key else partial_aggs)
        .groupBy(*keys)
        .agg(*exprs(*measures))
    )


def _round_columns(df: DataFrame, **decimals: int) -> DataFrame:
    return df.withColumns(
        {name: round_half_away(name, places) for name, places in decimals.items()}
    )


def daily_ridership(trips: DataFrame | SharedAggregates) -> DataFrame:
    """Aggregate trips, revenue and riders per day and corridor. A trip counts as complete if it has an exit stop."""
    mart = _roll_up(
        trips,
        keys=_DAY_KEY,
        detail=["corridor_name"],
        subtotals=["tapped_out", "revenue", "fares"],
        measures=[
            "max(corridor_name) AS corridor_name",
            "sum(trips) AS total_trips",
            "sum(tapped_out) AS complete_trips",
            "sum(trips - tapped_out) AS incomplete_trips",
            "sum(revenue) AS total_revenue",
            "try_divide(sum(revenue), sum(fares)) AS avg_fare",
            "sum(riders) AS unique_riders",
        ],
    )
    return _round_columns(mart, avg_fare=2)


def corridor_stats(trips: DataFrame | SharedAggregates) -> DataFrame:
    """Aggregate trips, completion rate, riders, revenue, and mean distance and duration per corridor.

    Unlike in :func:`daily_ridership`, a complete trip also requires both tap-in and tap-out latitudes.
    """
    mart = _roll_up(
        trips,
        keys=_CORRIDOR_KEY,
        detail=["corridor_name", "trip_date"],
        subtotals=["complete", "revenue", "metres", "measured", "minutes", "timed"],
        measures=[
            "max(corridor_name) AS corridor_name",
            "sum(trips) AS total_trips",
            "sum(complete) AS complete_trips",
            "100D * sum(complete) / sum(trips) AS completion_rate_pct",
            "bigint(size(collect_set(trip_date))) AS active_days",
            "sum(riders) AS unique_riders",
            "sum(revenue) AS total_revenue",
            "round(try_divide(sum(metres), sum(measured))) / 1000 AS avg_distance_km",
            "try_divide(sum(minutes), sum(timed)) AS avg_duration_min",
        ],
    )
    return _round_columns(mart, completion_rate_pct=2, avg_duration_min=1)


def stop_performance(trips: DataFrame) -> DataFrame:
    """Aggregate boardings and revenue per stop, with min-max scores from 0 to 100 for each.

    A stop with conflicting attributes gets one row per variant. Null revenue is scored as 0 but is excluded
    from the minimum, so the score can be negative. The declared data quality checks report both cases.
    """
    return score_stops(materialize(stop_totals(trips)))


def stop_totals(trips: DataFrame) -> DataFrame:
    """Compute the :func:`stop_performance` metrics that depend only on each stop's own boardings."""
    boardings = trips.filter("tap_in_stop_id IS NOT NULL").withColumnsRenamed(
        {
            "tap_in_stop_id": "stop_id",
            "tap_in_stop_name": "stop_name",
            "tap_in_lat": "lat",
            "tap_in_lon": "lon",
        }
    )
    return _roll_up(
        boardings,
        keys=["stop_id", "stop_name", "lat", "lon"],
        detail=["corridor_id"],
        subtotals=["revenue"],
        measures=[
            "sum(trips) AS total_boardings",
            "sum(revenue) AS total_revenue",
            "sum(riders) AS unique_riders",
            "count(corridor_id) AS corridors_served",
        ],
    )


def score_stops(stops: DataFrame) -> DataFrame:
    """Add volume, revenue and performance scores to the :func:`stop_totals` of all stops. Scans ``stops`` twice."""
    bounds_df = stops.selectExpr(
        "struct(min(total_boardings) AS quietest, max(total_boardings) AS busiest,"
        " min(total_revenue) AS poorest, max(total_revenue) AS richest)"
    )
    bounds = col("scale")
    volume = min_max_score(
        col("total_boardings"), bounds["quietest"], bounds["busiest"]
    )
    revenue = min_max_score(
        zeroifnull("total_revenue"), bounds["poorest"], bounds["richest"]
    )
    scored = stops.withColumn("scale", bounds_df.scalar()).withColumns(
        {
            "volume_score": volume,
            "revenue_score": revenue,
            "performance_score": (volume + revenue) / 2,
        }
    )
    return _round_columns(
        scored.drop("scale"), volume_score=2, revenue_score=2, performance_score=2
    )


def surge_analysis(trips: DataFrame | SharedAggregates) -> DataFrame:
    """Count trips per corridor, weekday and hour, with their ratio to the mean of the corridor's observed slots."""
    slots = _roll_up(
        trips,
        keys=_SLOT_KEY,
        detail=["corridor_name"],
        subtotals=[],
        measures=[
            "max(corridor_name) AS corridor_name",
            "sum(trips) AS trip_count",
            "sum(riders) AS unique_riders",
        ],
        window_key="corridor_id",
    )
    # Each window partition has at most 169 rows: one per hour of the week, plus one for null timestamps.
    indexed = slots.selectExpr(
        "corridor_id",
        "corridor_name",
        "day_of_week",
        "hour_of_day",
        "trip_count",
        "unique_riders",
        "trip_count / avg(trip_count) OVER (PARTITION BY corridor_id) AS demand_index",
    )
    return _round_columns(indexed, demand_index=3)


@dataclass(frozen=True)
class Mart:
    """A mart definition: table name, build function, trip count column, key and output sort order."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    trip_column: str
    key: tuple[str, ...]
    ranked_by: str | None = None

    def ordering(self) -> list[Column]:
        rank_order = [desc_nulls_last(self.ranked_by)] if self.ranked_by else []
        return [*rank_order, *map(asc_nulls_last, self.key)]

    def ordered(self, rows: DataFrame) -> DataFrame:
        return rows.orderBy(*self.ordering())


DAILY_RIDERSHIP = Mart("mart_daily_ridership", daily_ridership, "total_trips", _DAY_KEY)
CORRIDOR_STATS = Mart(
    "mart_corridor_stats", corridor_stats, "total_trips", _CORRIDOR_KEY, "total_trips"
)
STOP_PERFORMANCE = Mart(
    "mart_stop_performance",
    stop_performance,
    "total_boardings",
    ("stop_id", "stop_name", "lat", "lon"),
    "performance_score",
)
SURGE_ANALYSIS = Mart(
    "mart_surge_analysis", surge_analysis, "trip_count", _SLOT_KEY, "demand_index"
)
MARTS = (DAILY_RIDERSHIP, CORRIDOR_STATS, STOP_PERFORMANCE, SURGE_ANALYSIS)

# Marts that are grouped by corridor and include every trip.
CORRIDOR_MARTS = (DAILY_RIDERSHIP, CORRIDOR_STATS, SURGE_ANALYSIS)


def reconcile_trip_totals(
    trips: DataFrame, daily: DataFrame, corridors: DataFrame, surge: DataFrame
) -> DataFrame:
    """Return trip counts per corridor from the source and the three corridor marts, and whether all four match."""
    counts = union_all(
        [
            trips.selectExpr("corridor_id", "1L AS source_trips"),
            daily.selectExpr("corridor_id", "total_trips AS daily_trips"),
            corridors.selectExpr("corridor_id", "total_trips AS corridor_trips"),
            surge.selectExpr("corridor_id", "trip_count AS surge_trips"),
        ]
    )
    columns = counts.columns[1:]
    totals = counts.groupBy("corridor_id").agg(
        *exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in columns))
    )
    return totals.withColumn("matches", least(*columns) == greatest(*columns))
