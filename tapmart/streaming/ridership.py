"""Streaming updates to the daily ridership mart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapmart.plans.incremental import IncrementalDailyMart, mart_inputs
from tapmart.sources.tables import Warehouse
from tapmart.streaming.arrivals import start_stream

LIVE_DAILY_RIDERSHIP = "live_daily_ridership"


def start_daily_ridership(
    taps: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that applies each micro-batch of taps to the daily mart as an incremental load.

    Arbitrarily late taps are included and distinct rider counts are exact, so a watermark could never evict
    state. History is stored in date partitions instead, and each micro-batch reads only the affected partitions.
    """
    mart = IncrementalDailyMart(warehouse, LIVE_DAILY_RIDERSHIP)
    return start_stream(
        mart_inputs(taps), warehouse, LIVE_DAILY_RIDERSHIP, mart.apply_trips, interval
    )
