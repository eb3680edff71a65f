"""Quality gate that runs the declared checks on an export before any table is replaced."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tapmart.models.checks import (
    STG_CORRIDORS,
    STG_STOPS,
    STG_TRANSACTIONS,
    TRIPS_ENRICHED,
    check_models,
)
from tapmart.models.marts import MARTS, Mart, SharedAggregates
from tapmart.models.staging import stage_corridors, stage_stops, stage_transactions
from tapmart.models.trips import enrich_trips
from tapmart.operators.union import union_all
from tapmart.runtime import run_concurrently, materialize
from tapmart.sources.tables import Warehouse

GATE_RESULTS = "gate_results"


def check_marts_dry_run(trips: DataFrame) -> DataFrame:
    """Compute the marts from ``trips`` and run their declared checks without writing the mart tables."""
    aggregates = SharedAggregates(trips)

    def check_mart(mart: Mart) -> DataFrame:
        return materialize(check_models({mart.name: aggregates.build(mart)}))

    return union_all(
        run_concurrently(
            trips.sparkSession, [partial(check_mart, mart) for mart in MARTS]
        )
    )


def run_quality_gate(
    warehouse: Warehouse, taps: DataFrame, stops: DataFrame, corridors: DataFrame
) -> DataFrame:
    """Run every declared check as a build would, storing only the report."""
    trips = enrich_trips(stage_transactions(taps))
    # The enriched trips contain all staging columns, so both layers are checked in the same scans.
    views = {
        STG_TRANSACTIONS: trips,
        TRIPS_ENRICHED: trips,
        STG_STOPS: stage_stops(stops),
        STG_CORRIDORS: stage_corridors(corridors),
    }
    reports = run_concurrently(
        warehouse.spark,
        [lambda: materialize(check_models(views)), lambda: check_marts_dry_run(trips)],
    )
    return warehouse.store(GATE_RESULTS, union_all(reports).coalesce(1))
