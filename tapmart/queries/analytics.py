"""Analytics queries for riders, trip lengths, stops, corridors and flows, plus the trained models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tapmart.models import (
    corridors,
    crowding,
    exits,
    flows,
    forecast,
    lengths,
    riders,
    segments,
    stops,
)
from tapmart.models.marts import SURGE_ANALYSIS
from tapmart.queries.layers import (
    dated_trips,
    enriched_trips,
    raw_taps,
    staged_trips,
    stored_mart,
    timed_trips,
)
from tapmart.sources.inputs import read_table
from tapmart.sources.tables import Warehouse

# Training data begins at the start of the month; the last week is held out for testing.
_TRAINING_START = dt.date(2023, 4, 1)
_TEST_WEEK_START = dt.date(2023, 4, 24)


def rider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the rider summary mart, with one row per card."""
    return Warehouse.scratch(spark).store(
        "mart_rider_summary", riders.rider_summary(dated_trips(spark, data_dir))
    )


def rider_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and riders by corridor, sex and age band."""
    return riders.rider_demographics(dated_trips(spark, data_dir))


def card_spend_month_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card's spend month over month."""
    return riders.compare_spend(
        raw_taps(spark, data_dir), read_table(spark, data_dir, "taps_prior")
    )


def approx_unique_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize rider sketches per corridor and day, then roll them up into approximate distinct counts."""
    sketches_df = Warehouse.scratch(spark).store(
        "rider_sketches", riders.rider_sketches(dated_trips(spark, data_dir))
    )
    return riders.estimate_riders(sketches_df)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of trip duration per corridor."""
    return lengths.duration_percentiles(timed_trips(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate trip duration percentiles per corridor and for the network."""
    return lengths.estimate_duration_quantiles(timed_trips(spark, data_dir))


def distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue into 2 km distance bands."""
    return lengths.distance_bands(staged_trips(spark, data_dir))


def stop_rank_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boarding stop's percentile ranks by volume and revenue, and its volume z-score."""
    return stops.score_stops_by_rank(staged_trips(spark, data_dir))


def stop_interchange_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ``stops`` table into interchanges by linking stops at most 250 metres apart."""
    return stops.find_interchanges(
        read_table(spark, data_dir, "stops"), staged_trips(spark, data_dir)
    )


def stop_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the busier stops into four segments by time-of-day boarding pattern."""
    return segments.demand_segments(dated_trips(spark, data_dir))


def stop_od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, riders and travel time for each origin-destination stop pair."""
    return flows.origin_destination_matrix(timed_trips(spark, data_dir))


def stop_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stop's centrality in the passenger flow graph."""
    return flows.stop_flow_rank(staged_trips(spark, data_dir))


def corridor_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers between corridors made within 30 minutes."""
    return flows.corridor_transfers(staged_trips(spark, data_dir))


def corridor_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the passenger load after each stop, and its peak hour, per corridor and direction."""
    return crowding.load_profile(staged_trips(spark, data_dir))


def corridor_revenue_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per passenger-kilometre for each corridor, flagging fare-free corridors."""
    return corridors.revenue_per_passenger_km(enriched_trips(spark, data_dir))


def corridor_surge_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each corridor's weekday-hour slots against those of the whole network."""
    return corridors.surge_ranks(stored_mart(spark, data_dir, SURGE_ANALYSIS))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly demand per corridor for the last week of the month."""
    return forecast.forecast_demand(
        staged_trips(spark, data_dir), _TRAINING_START, _TEST_WEEK_START
    )


def exit_stop_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the exit stop for every trip that has no tap-out or falls in the last week of the month."""
    return exits.backtest_exits(staged_trips(spark, data_dir), _TEST_WEEK_START)
