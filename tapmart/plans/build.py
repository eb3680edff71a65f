"""The warehouse build: dimensions, staging, enrichment, the four marts and their checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tapmart.functions.expressions import literal
from tapmart.models.checks import (
    STG_CORRIDORS,
    STG_STOPS,
    STG_TRANSACTIONS,
    TRIPS_ENRICHED,
    UPSTREAM,
    check_and_count,
)
from tapmart.models.marts import MARTS, Mart, SharedAggregates
from tapmart.models.staging import stage_corridors, stage_stops, stage_transactions
from tapmart.models.trips import enrich_trips
from tapmart.operators.union import union_all
from tapmart.runtime import run_concurrently
from tapmart.sources.inputs import publish_view
from tapmart.sources.tables import Warehouse

DIM_STOPS = "dim_stops"
DIM_CORRIDORS = "dim_corridors"
CHECK_RESULTS = "check_results"

# Stages run sequentially; the model groups within a stage are built and checked concurrently.
_MART_GROUPS = [[mart.name] for mart in MARTS]
_DEFAULT_STAGES = [
    [[STG_STOPS], [STG_CORRIDORS], [STG_TRANSACTIONS, TRIPS_ENRICHED], *_MART_GROUPS]
]
_STRICT_STAGES = [
    [[STG_STOPS], [STG_CORRIDORS], [STG_TRANSACTIONS]],
    [[TRIPS_ENRICHED]],
    _MART_GROUPS,
]


@dataclass(frozen=True)
class Build:
    """The built models, their row counts, the stored check results and the names of any skipped models."""

    models: Mapping[str, DataFrame]
    sizes: DataFrame
    checks: DataFrame
    skipped: Sequence[str]

    def has_errors(self) -> bool:
        return bool(_models_with_errors(self.checks))

    def summary(self) -> DataFrame:
        """Return the ``row_count`` of each ``relation`` and, for marts, the ``trip_total``."""
        trip_totals = [
            self.models[mart.name].selectExpr(
                f"{literal(mart.name)} AS relation",
                f"coalesce(sum({mart.trip_column}), 0) AS trip_total",
            )
            for mart in MARTS
            if mart.name in self.models
        ]
        metrics_df = union_all(
            [self.sizes.selectExpr("*", "bigint(NULL) AS trip_total"), *trip_totals]
        )
        return (
            metrics_df.groupBy("relation")
            .max("row_count", "trip_total")
            .toDF(*metrics_df.columns)
        )


def load_stops(warehouse: Warehouse, stops: DataFrame) -> DataFrame:
    """Write the stop dimension and publish its staging view."""
    return publish_view(stage_stops(warehouse.store(DIM_STOPS, stops)), STG_STOPS)


def load_corridors(warehouse: Warehouse, corridors: DataFrame) -> DataFrame:
    """Write the corridor dimension and publish its staging view."""
    return publish_view(
        stage_corridors(warehouse.store(DIM_CORRIDORS, corridors)), STG_CORRIDORS
    )


def store_mart(warehouse: Warehouse, mart: Mart, trips: DataFrame) -> DataFrame:
    """Rebuild one mart from enriched trips and return its stored rows."""
    return warehouse.store(mart.name, mart.build(trips))


def store_marts(
    warehouse: Warehouse, marts: Sequence[Mart], trips: DataFrame
) -> list[DataFrame]:
    """Rebuild several marts concurrently, sharing scans of the trips."""
    return run_concurrently(
        warehouse.spark, _mart_steps(warehouse, marts, trips).values()
    )


def _mart_steps(
    warehouse: Warehouse, marts: Sequence[Mart], trips: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    aggregates = SharedAggregates(trips)
    return {
        mart.name: lambda mart=mart: warehouse.store(mart.name, aggregates.build(mart))
        for mart in marts
    }


def build_warehouse(
    warehouse: Warehouse,
    taps: DataFrame,
    stops: DataFrame,
    corridors: DataFrame,
    strict: bool = False,
) -> Build:
    """Build and check all eight models, and store the check results.

    The trip layers remain views: the marts read only a few columns of the Parquet input, which is cheaper than
    materializing a wide table. Every table is replaced atomically, so an interrupted build is safe to rerun.

    Failed checks are non-blocking unless ``strict`` is set. A strict build runs layer by layer and skips models
    downstream of one with an error, leaving their existing tables unchanged.
    """
    transactions = stage_transactions(taps)
    trips = enrich_trips(transactions)
    steps: dict[str, Callable[[], DataFrame]] = {
        STG_TRANSACTIONS: partial(publish_view, transactions, STG_TRANSACTIONS),
        STG_STOPS: partial(load_stops, warehouse, stops),
        STG_CORRIDORS: partial(load_corridors, warehouse, corridors),
        TRIPS_ENRICHED: partial(publish_view, trips, TRIPS_ENRICHED),
        **_mart_steps(warehouse, MARTS, trips),
    }

    def build_and_check(
        names: Sequence[str],
    ) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
        built_models = {name: steps[name]() for name in names}
        # Enrichment only adds columns, so run the staging checks on the enriched trips to share a scan.
        models_to_check = {
            name: trips if df is transactions else df
            for name, df in built_models.items()
        }
        return built_models, *check_and_count(models_to_check)

    models: dict[str, DataFrame] = {}
    reports: list[DataFrame] = []
    row_counts: list[DataFrame] = []
    for stage in _STRICT_STAGES if strict else _DEFAULT_STAGES:
        failed_models = _models_with_errors(union_all(reports)) if reports else set()
        groups = [
            group
            for group in stage
            if all(failed_models.isdisjoint(UPSTREAM[name]) for name in group)
        ]
        actions = [partial(build_and_check, group) for group in groups]
        for built_models, report, counts in run_concurrently(warehouse.spark, actions):
            models |= built_models
            reports.append(report)
            row_counts.append(counts)

    checks = warehouse.store(CHECK_RESULTS, union_all(reports).coalesce(1))
    return Build(
        models,
        union_all(row_counts),
        checks,
        skipped=[name for name in steps if name not in models],
    )


def _models_with_errors(report: DataFrame) -> set[str]:
    return {
        row.model for row in report.filter("status = 'error'").select("model").collect()
    }
