"""Incrementally sessionize each card's taps into journeys, handling out-of-order data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapmart.functions.expressions import exprs
from tapmart.models.flows import JOURNEY_GAP_MINUTES, link_journeys, single_leg_journeys
from tapmart.models.staging import stage_transactions
from tapmart.runtime import materialize
from tapmart.sources.tables import Table, Warehouse
from tapmart.streaming.arrivals import start_stream

CARD_JOURNEYS = "card_journeys"


def start_card_journeys(
    taps: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that merges each micro-batch of taps into the journeys table, partitioned by start date.

    Spark's session windows close at the watermark, whereas here an arbitrarily late tap can still merge two journeys.
    """
    merge_batch = partial(
        merge_legs, warehouse.table(CARD_JOURNEYS, partition_by="start_date")
    )
    return start_stream(
        single_leg_journeys(stage_transactions(taps)),
        warehouse,
        CARD_JOURNEYS,
        merge_batch,
        interval,
    )


def merge_legs(table: Table, legs: DataFrame, batch: int) -> None:
    """Merge new legs into the stored journeys, reading only the date partitions they could affect.

    Partition metadata records each date's tap-in time range, so pruning does not miss multi-day journeys.
    """
    if table.holds_batch(batch):
        return
    affected_dates: set[str] = set()
    if table.exists():
        new_ranges = _tap_in_ranges_by_date(legs)
        gap_seconds = 60 * JOURNEY_GAP_MINUTES + 1
        affected_dates = set(new_ranges) | {
            date
            for date, (start, end) in table.notes().items()
            if any(
                start - gap_seconds <= new_end and new_start <= end + gap_seconds
                for new_start, new_end in new_ranges.values()
            )
        }
        legs = table.read(affected_dates).drop("start_date").unionByName(legs)
    journeys = materialize(
        link_journeys(legs).selectExpr("*", "date(first_tap_in) AS start_date")
    )
    table.replace_dates(
        journeys, affected_dates, batch, notes=_tap_in_ranges_by_date(journeys)
    )


def _tap_in_ranges_by_date(journeys: DataFrame) -> dict[str, list[int]]:
    """Return the earliest and latest tap-in for each journey start date, in epoch seconds."""
    bounds = ("min(first_tap_in)", "max(last_tap_in)")
    epoch_exprs = (
        f"timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', {bound})"
        for bound in bounds
    )
    ranges = (
        journeys.groupBy(*exprs("date(first_tap_in)"))
        .agg(*exprs(*epoch_exprs))
        .toDF("day", "first", "last")
    )
    return {
        day: time_range
        for day, *time_range in ranges.selectExpr(
            "string(day)", "first", "last"
        ).collect()
    }
