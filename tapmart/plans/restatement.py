"""Propagate corrections and late-arriving transactions to the four marts and record a change log."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tapmart.functions.expressions import exprs, literal
from tapmart.models.marts import (
    DAILY_RIDERSHIP,
    MARTS,
    STOP_PERFORMANCE,
    Mart,
    SharedAggregates,
    score_stops,
    stop_totals,
)
from tapmart.models.staging import stage_transactions
from tapmart.models.trips import enrich_trips
from tapmart.operators.lookup import lookup_join
from tapmart.operators.union import union_all
from tapmart.plans.upsert import CurrentTransactions
from tapmart.runtime import run_concurrently, materialize
from tapmart.sources.tables import Dates, Warehouse, distinct_dates

MART_CHANGES = "mart_changes"

# Tolerance for floating-point error from summing the same fares in a different order.
_REVENUE_TOLERANCE = 0.005
_SCOPE_COLUMNS = ("trip_date", "corridor_id", "tap_in_stops")
_KEYS = (
    "corridor_id",
    "trip_date",
    "day_of_week",
    "hour_of_day",
    "stop_id",
    "stop_name",
    "lat",
    "lon",
)
_METRIC_COLUMNS = [
    f"{metric}_{state}"
    for metric in ("trips", "riders", "revenue")
    for state in ("before", "after")
]


@dataclass(frozen=True)
class _MartUpdate:
    """The rows to write to a mart and their diff against the published rows."""

    rows: DataFrame
    changes: DataFrame


class RestatedMarts:
    """The current transactions, the four marts derived from them, and a change log of every restated row.

    Only keys affected by the old or new version of a changed transaction are recomputed: its date in the daily
    mart, its boarding stop in the stop mart and its corridor in the other two.

    An update first persists those keys as its scope, then writes the log, then writes each mart in one commit, and
    finally clears the scope. If it is interrupted, the next call completes it without duplicating log entries.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self.transactions = CurrentTransactions(warehouse, "restated_transactions")
        self.marts = {mart: warehouse.table(mart.name) for mart in MARTS}
        self.marts[DAILY_RIDERSHIP] = warehouse.table(
            DAILY_RIDERSHIP.name, partition_by="trip_date"
        )
        self.log = warehouse.table(MART_CHANGES)
        self._scope = warehouse.table("restatement_scope")

    def initialize(self, taps: DataFrame) -> None:
        """Run a full refresh from an export, keeping each transaction's last record, and clear the change log."""
        self.transactions.initialize(taps)
        aggregates = SharedAggregates(_trips(self.transactions.table.read()))
        run_concurrently(
            self.spark,
            [
                lambda mart=mart: self.marts[mart].replace(aggregates.build(mart))
                for mart in MARTS
            ],
        )
        empty_marts = {mart: table.read(dates=()) for mart, table in self.marts.items()}
        self.log.replace(
            _build_change_log(
                [mart_changes(mart, df, df) for mart, df in empty_marts.items()], 0
            ).limit(0)
        )

    def apply(self, change_feed: DataFrame) -> None:
        """Upsert the change feed and restate the marts. Previously applied records have no effect."""
        if not self.marts[DAILY_RIDERSHIP].is_partitioned():
            raise ValueError(
                "These marts were not built for restatement; start them over from an export."
            )
        self._catch_up()
        self.transactions.merge(change_feed)
        self._catch_up()

    def _catch_up(self) -> None:
        if self.transactions.has_pending():
            self._scope.replace(
                self.transactions.pending_versions(*_SCOPE_COLUMNS).distinct()
            )
        if not self._scope.exists():
            return
        scope = self._scope.read()
        if dates := distinct_dates(scope, "trip_date"):
            self.transactions.compact(dates)
            self._restate(scope, dates)
            self._scope.replace(scope.limit(0))

    def _restate(self, scope: DataFrame, dates: Dates) -> None:
        updates = run_concurrently(
            self.spark, [partial(self._revise, mart, scope, dates) for mart in MARTS]
        )
        update_no = self._scope.version()
        self.log.append(
            _build_change_log([update.changes for update in updates], update_no),
            update_no,
        )

        def write_update(mart: Mart, update: _MartUpdate) -> None:
            if mart is DAILY_RIDERSHIP:
                self.marts[mart].replace_dates(update.rows, dates)
            else:
                self.marts[mart].replace(update.rows)

        run_concurrently(
            self.spark,
            [
                partial(write_update, mart, update)
                for mart, update in zip(MARTS, updates)
            ],
        )

    def _revise(self, mart: Mart, scope: DataFrame, dates: Dates) -> _MartUpdate:
        if mart is DAILY_RIDERSHIP:
            updated_df = materialize(
                mart.build(_trips(self.transactions.table.read(dates)))
            )
            return _MartUpdate(
                updated_df, mart_changes(mart, self.marts[mart].read(dates), updated_df)
            )

        join_key = "tap_in_stops" if mart is STOP_PERFORMANCE else "corridor_id"
        affected_keys = scope.select(join_key).distinct()
        published_df = self.marts[mart].read()
        trips = _trips(
            lookup_join(
                self.transactions.table.read(), affected_keys, join_key, "left_semi"
            )
        )
        unaffected_df = published_df.join(
            affected_keys.toDF(mart.key[0]), mart.key[0], "left_anti"
        )
        if mart is STOP_PERFORMANCE:
            totals = stop_totals(trips)
            # Scores are relative to the min and max across all stops, so rescore every stop from its totals.
            updated_df = score_stops(
                materialize(totals.union(unaffected_df.select(*totals.columns)))
            )
        else:
            updated_df = materialize(mart.build(trips).unionByName(unaffected_df))
        return _MartUpdate(updated_df, mart_changes(mart, published_df, updated_df))


def mart_changes(mart: Mart, before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the keys whose trips, riders or revenue differ between two mart snapshots. Key matching is null-safe."""
    revenue = "total_revenue" if "total_revenue" in before.columns else "double(NULL)"
    metrics = {"trips": mart.trip_column, "riders": "unique_riders", "revenue": revenue}
    snapshots_df = union_all(
        df.selectExpr(
            *mart.key,
            *(f"{column} AS {metric}_{state}" for metric, column in metrics.items()),
        )
        for state, df in (("before", before), ("after", after))
    )
    return (
        snapshots_df.groupBy(*mart.key)
        .agg(*exprs(*(f"max({name}) AS {name}" for name in _METRIC_COLUMNS)))
        .fillna(0, [name for name in _METRIC_COLUMNS if not name.startswith("revenue")])
        .filter(
            f"""trips_before <> trips_after OR riders_before <> riders_after
                OR isnull(revenue_before) <> isnull(revenue_after)
                OR revenue_before <> revenue_after AND abs(revenue_before - revenue_after) > {_REVENUE_TOLERANCE}"""
        )
        .selectExpr(
            f"{literal(mart.name)} AS mart",
            *mart.key,
            "CASE 0 WHEN trips_before THEN 'added' WHEN trips_after THEN 'removed' ELSE 'changed' END AS change_type",
            *_METRIC_COLUMNS,
        )
    )


def _build_change_log(changes: list[DataFrame], update_no: int) -> DataFrame:
    return union_all(changes).select(
        lit(update_no).alias("update_no"),
        "mart",
        *_KEYS,
        "change_type",
        *_METRIC_COLUMNS,
    )


def _trips(transactions: DataFrame) -> DataFrame:
    return enrich_trips(stage_transactions(transactions))
