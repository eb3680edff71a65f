"""Upsert corrections and late-arriving transactions to maintain one current row per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, desc_nulls_last, lit

from tapmart.operators.lookup import lookup_join
from tapmart.operators.ranking import deduplicate
from tapmart.runtime import Materializer, run_concurrently, scratch_tables
from tapmart.sources.schemas import SOURCE_FIELDS
from tapmart.sources.tables import Dates, Warehouse, distinct_dates


class CurrentTransactions:
    """A table keyed by ``trans_id`` and partitioned by trip date, with a quarantine table for null ids.

    ``action`` records whether a row was ``kept`` from the export, or ``updated`` or ``inserted`` by the feed.

    The table is merge-on-read: a merge only appends pending rows, which take precedence over settled rows on read.
    Merge cost therefore scales with the feed, and :meth:`compact` can rewrite the affected partitions later.
    """

    def __init__(
        self, warehouse: Warehouse, name: str = "current_transactions"
    ) -> None:
        self.spark = warehouse.spark
        self.table = warehouse.table(name, partition_by=["layer", "trip_date"])
        self.quarantine = warehouse.table(f"{name}_quarantine")

    def initialize(self, taps: DataFrame) -> None:
        """Overwrite the table and quarantine from an export, keeping the last line for each transaction."""
        export_df = taps.selectExpr(
            *SOURCE_FIELDS,
            "int(NULL) AS revision",
            "bigint(NULL) AS delivery_no",
            "line_no",
        )
        latest_df = deduplicate(
            export_df.filter("trans_id IS NOT NULL"), "trans_id", [desc("line_no")]
        )
        current_df = _with_partition_columns(
            latest_df.selectExpr("* EXCEPT (line_no)", "'kept' AS action"), "settled"
        )
        null_id_df = export_df.filter("trans_id IS NULL")
        run_concurrently(
            self.spark,
            [
                lambda: self.table.replace(current_df),
                lambda: self.quarantine.replace(null_id_df),
            ],
        )

    def merge(self, feed: DataFrame) -> None:
        """Upsert deliveries by highest revision, then latest delivery. Any delivery supersedes the export.

        Each stored row carries its version, so merges are idempotent and deliveries can arrive in any order.
        """
        deliveries = feed.select(*SOURCE_FIELDS, "revision", "delivery_no")
        with scratch_tables(self.spark, "upsert") as materialize:
            self._apply(deliveries.filter("trans_id IS NOT NULL"), materialize)
        self._set_aside(deliveries.filter("trans_id IS NULL"))

    def read(self) -> DataFrame:
        """Return the current row for each transaction."""
        return _resolve_current_rows(self.table.read()).select(
            *SOURCE_FIELDS, "revision", "action"
        )

    def has_pending(self) -> bool:
        """Return whether any changes await compaction, without reading rows."""
        return any("/layer=pending/" in folder for folder in self.table.folders())

    def pending_versions(self, *columns: str) -> DataFrame:
        """Return the given columns for all stored versions of transactions with pending changes."""
        stored_df = self.table.read()
        pending_ids = stored_df.filter("layer = 'pending'").select("trans_id")
        return lookup_join(
            stored_df.select("trans_id", *columns), pending_ids, "trans_id", "left_semi"
        ).select(*columns)

    def compact(self, dates: Dates | None = None) -> None:
        """Compact pending rows, rewriting only the dates in :meth:`pending_versions`. Pass ``dates`` if known."""
        if self.has_pending():
            dates = dates or distinct_dates(
                self.pending_versions("trip_date"), "trip_date"
            )
            self.table.replace_dates(
                _with_partition_columns(
                    _resolve_current_rows(self.table.read(dates)), "settled"
                ),
                dates,
            )

    def _apply(self, deliveries: DataFrame, materialize: Materializer) -> None:
        """Append inserts and newer versions. Stored key columns are filtered by the feed's ids before any shuffle."""
        incoming_df = materialize(_latest_versions(deliveries))
        versions = self.table.read().select(
            "trans_id", "revision", "delivery_no", "action"
        )
        matched_df = _latest_versions(
            lookup_join(
                versions, incoming_df.select("trans_id"), "trans_id", "left_semi"
            )
        )
        stored_df = matched_df.selectExpr(
            "trans_id", "struct(revision, delivery_no, action) AS stored"
        )
        action_sql = (
            "if(stored.action IN ('kept', 'updated'), 'updated', 'inserted') AS action"
        )
        changes = (
            # Force a sort-merge join: the table grows, but its compressed key columns look small enough to broadcast.
            incoming_df.join(stored_df.hint("merge"), "trans_id", "left")
            # Structs compare field by field with nulls first, and both fields are null for export rows.
            .filter(
                "(revision, delivery_no) > (stored.revision, stored.delivery_no)"
            ).selectExpr(*deliveries.columns, action_sql)
        )
        self.table.append(_with_partition_columns(changes, "pending"))

    def _set_aside(self, deliveries: DataFrame) -> None:
        quarantined_df = self.quarantine.read()
        existing_delivery_nos = quarantined_df.filter("delivery_no IS NOT NULL").select(
            "delivery_no"
        )
        new_df = deliveries.distinct().join(
            existing_delivery_nos, "delivery_no", "left_anti"
        )
        self.quarantine.append(
            new_df.withColumn("line_no", lit(None).cast("bigint")).select(
                *quarantined_df.columns
            )
        )


def _with_partition_columns(df: DataFrame, layer: str) -> DataFrame:
    return df.withColumns(
        {"layer": lit(layer), "trip_date": col("tap_in_time").cast("date")}
    )


def _latest_versions(versions: DataFrame) -> DataFrame:
    return deduplicate(
        versions,
        "trans_id",
        [desc_nulls_last("revision"), desc_nulls_last("delivery_no")],
    )


def _resolve_current_rows(stored_df: DataFrame) -> DataFrame:
    pending_df = stored_df.filter("layer = 'pending'")
    unchanged_df = lookup_join(
        stored_df.filter("layer = 'settled'"),
        pending_df.select("trans_id"),
        "trans_id",
        "left_anti",
    )
    return unchanged_df.unionByName(_latest_versions(pending_df))
