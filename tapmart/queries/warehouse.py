"""Queries for the warehouse layers, the full build and its data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapmart.models import marts
from tapmart.models.checks import (
    STG_CORRIDORS,
    STG_STOPS,
    STG_TRANSACTIONS,
    TRIPS_ENRICHED,
    check_models,
    summarise_checks,
)
from tapmart.models.staging import stage_corridors, stage_stops
from tapmart.plans.build import build_warehouse, store_marts
from tapmart.plans.gate import check_marts_dry_run, run_quality_gate
from tapmart.queries.layers import (
    build_inputs,
    enriched_trips,
    staged_trips,
    stored_mart,
)
from tapmart.sources.inputs import publish_view, read_table
from tapmart.sources.tables import Warehouse


def stg_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trips and register them as a view."""
    return publish_view(staged_trips(spark, data_dir), STG_TRANSACTIONS)


def int_trips_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips enriched with time slot, duration, distance and completeness, and register them as a view."""
    return publish_view(enriched_trips(spark, data_dir), TRIPS_ENRICHED)


def _build_ordered_mart(
    spark: SparkSession, data_dir: str, mart: marts.Mart
) -> DataFrame:
    return mart.ordered(stored_mart(spark, data_dir, mart))


def mart_daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write trips, revenue and riders per day and corridor, and return them sorted by those keys."""
    return _build_ordered_mart(spark, data_dir, marts.DAILY_RIDERSHIP)


def mart_corridor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-corridor statistics and return them with the busiest corridors first."""
    return _build_ordered_mart(spark, data_dir, marts.CORRIDOR_STATS)


def mart_stop_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write performance scores per boarding stop and return them with the best-performing stops first."""
    return _build_ordered_mart(spark, data_dir, marts.STOP_PERFORMANCE)


def mart_surge_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write demand per corridor, weekday and hour, and return it with the largest surges first."""
    return _build_ordered_mart(spark, data_dir, marts.SURGE_ANALYSIS)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full build and report the size of each relation."""
    return build_warehouse(
        Warehouse.scratch(spark), *build_inputs(spark, data_dir)
    ).summary()


def checks_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks for the three staging models."""
    return check_models(
        {
            STG_TRANSACTIONS: staged_trips(spark, data_dir),
            STG_STOPS: stage_stops(read_table(spark, data_dir, "stops")),
            STG_CORRIDORS: stage_corridors(read_table(spark, data_dir, "corridors")),
        }
    )


def checks_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks for the enriched trips."""
    return check_models({TRIPS_ENRICHED: enriched_trips(spark, data_dir)})


def checks_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks for the four marts."""
    return check_marts_dry_run(enriched_trips(spark, data_dir))


def quality_gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results of all data quality checks and report which models a strict build would skip."""
    return summarise_checks(
        run_quality_gate(Warehouse.scratch(spark), *build_inputs(spark, data_dir))
    )


def mart_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile per-corridor trip counts in the stored marts against the enriched trips."""
    trips = enriched_trips(spark, data_dir)
    return marts.reconcile_trip_totals(
        trips, *store_marts(Warehouse.scratch(spark), marts.CORRIDOR_MARTS, trips)
    )
