"""Deduplicate an at-least-once feed into a table that stores each delivery exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tapmart.models.staging import stage_transactions
from tapmart.models.trips import with_time_slot
from tapmart.operators.lookup import lookup_join
from tapmart.sources.tables import Table, Warehouse
from tapmart.streaming.arrivals import start_stream

FEED_DELIVERIES = "feed_deliveries"
DELIVERIES_PER_RANGE = 10_000_000

_STORED_COLUMNS = (
    "delivery_no",
    "transaction_id",
    "revision",
    "card_id",
    "card_bank",
    "corridor_id",
    "trip_date",
    "pay_amount",
    "has_tap_out",
)


def start_feed_ingest(
    feed: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends the new deliveries in each micro-batch.

    Duplicates can arrive arbitrarily late, so the target table itself serves as the deduplication state.
    """
    staged = with_time_slot(
        stage_transactions(feed, keep=("delivery_no", "revision"))
    ).select(*_STORED_COLUMNS)
    append_batch = partial(
        append_new_deliveries,
        warehouse.table(FEED_DELIVERIES, partition_by="delivery_range"),
    )
    return start_stream(staged, warehouse, FEED_DELIVERIES, append_batch, interval)


def append_new_deliveries(table: Table, deliveries: DataFrame, batch: int) -> None:
    """Append deliveries whose ``delivery_no`` is not in the table. Rows with the same key are assumed identical.

    The table is partitioned by ``delivery_range``, so a late duplicate scans one partition, not the full table.
    """
    deliveries = deliveries.withColumn(
        "delivery_range", expr(f"delivery_no div {DELIVERIES_PER_RANGE}")
    )
    new_rows = deliveries.distinct()
    if table.exists():
        partitions = {
            row[0]
            for row in deliveries.selectExpr("string(delivery_range)")
            .distinct()
            .collect()
        }
        existing_keys, incoming_keys = (
            df.select("delivery_no") for df in (table.read(partitions), deliveries)
        )
        new_rows = new_rows.join(
            lookup_join(existing_keys, incoming_keys, "delivery_no", "left_semi"),
            "delivery_no",
            "left_anti",
        )
    table.append(new_rows, batch)
