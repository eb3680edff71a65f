"""Incremental updates of the daily mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tapmart.functions.expressions import exprs
from tapmart.functions.numeric import round_half_away
from tapmart.models.staging import stage_transactions
from tapmart.models.trips import with_time_slot
from tapmart.operators.lookup import lookup_join
from tapmart.operators.union import union_all
from tapmart.runtime import materialize
from tapmart.sources.tables import Dates, Warehouse, distinct_dates

_KEY = ("trip_date", "corridor_id")


def mart_inputs(taps: DataFrame) -> DataFrame:
    """Convert batch or streaming raw taps to trips, selecting only the columns that the daily mart needs."""
    trips = with_time_slot(stage_transactions(taps))
    return trips.select(
        "trip_date",
        "corridor_id",
        "corridor_name",
        "card_id",
        "has_tap_out",
        "pay_amount",
    )


class IncrementalDailyMart:
    """The daily mart, partitioned by date, with the ID of the last batch that changed each row.

    Each batch's subtotals are merged into the affected date partitions, regardless of their age, so no trip is
    aggregated twice. Unique rider counts are also additive, because a card is counted only in the first batch where
    it appears for a corridor and date. These first-seen records are the only trip-level state retained.
    """

    def __init__(
        self, warehouse: Warehouse, name: str = "mart_daily_incremental"
    ) -> None:
        self.mart = warehouse.table(name, partition_by="trip_date")
        self.sightings = warehouse.table(f"{name}_sightings", partition_by="trip_date")

    def apply_load(self, taps: DataFrame, batch_id: int) -> None:
        """Apply a batch of raw taps. Reapplying a batch ID completes it if interrupted and is otherwise a no-op."""
        self.apply_trips(mart_inputs(taps), batch_id)

    def apply_trips(self, trips: DataFrame, batch_id: int) -> None:
        """Like :meth:`apply_load`, but for a batch already transformed by :func:`mart_inputs`."""
        if self.mart.holds_batch(batch_id):
            return
        dates = distinct_dates(trips, "trip_date") if self.sightings.exists() else None
        if not self.sightings.holds_batch(batch_id):
            self.sightings.append(
                self._unseen(trips, dates).withColumn("first_load", lit(batch_id)),
                batch_id,
            )
        new_riders = self.sightings.read(dates).filter(col("first_load") == batch_id)
        subtotals = [
            _compute_subtotals(trips).withColumn("last_load", lit(batch_id)),
            new_riders.groupBy(*_KEY).agg(*exprs("count(1) AS unique_riders")),
            *([self.mart.read(dates)] if self.mart.exists() else []),
        ]
        self.mart.replace_dates(
            _merge_subtotals(union_all(subtotals)), dates or (), batch_id
        )

    def read(self) -> DataFrame:
        """Return the mart as of the last completed batch."""
        return self.mart.read().drop("fares")

    def _unseen(self, trips: DataFrame, dates: Dates | None) -> DataFrame:
        """Return the batch's (date, corridor, card) keys that are not stored yet.

        Stored keys are first filtered by the batch's keys to avoid shuffling the state table.
        """
        rider_keys = (
            trips.filter("card_id IS NOT NULL").select(*_KEY, "card_id").distinct()
        )
        if not dates:
            return rider_keys
        # Wrap the join keys in a struct so that null dates match.
        join_key = struct(*rider_keys.columns).alias("sighting")
        incoming = materialize(rider_keys.select(join_key))
        existing = materialize(
            lookup_join(
                self.sightings.read(dates).select(join_key),
                incoming,
                "sighting",
                "left_semi",
            )
        )
        return incoming.join(existing, "sighting", "left_anti").select("sighting.*")


def _compute_subtotals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*_KEY, "corridor_name").agg(
        *exprs(
            "count(1) AS total_trips",
            "count_if(has_tap_out) AS complete_trips",
            "sum(pay_amount) AS total_revenue",
            "count(pay_amount) AS fares",
        )
    )


def _merge_subtotals(subtotals: DataFrame) -> DataFrame:
    mart = subtotals.groupBy(*_KEY).agg(
        *exprs(
            "max(corridor_name) AS corridor_name",
            "sum(total_trips) AS total_trips",
            "sum(complete_trips) AS complete_trips",
            "sum(total_trips - complete_trips) AS incomplete_trips",
            "sum(total_revenue) AS total_revenue",
            "try_divide(sum(total_revenue), sum(fares)) AS avg_fare",
            "coalesce(sum(unique_riders), 0) AS unique_riders",
            "max(last_load) AS last_load",
            "sum(fares) AS fares",
        )
    )
    return mart.withColumn("avg_fare", round_half_away("avg_fare", 2))
