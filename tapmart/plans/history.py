"""Load monthly exports, one source at a time, into a single trip history table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapmart.models.history import conform_trips, monthly_ridership
from tapmart.runtime import scratch_tables
from tapmart.sources.tables import Warehouse
from tapmart.sources.tap_csv import scan_csv

TRIP_HISTORY = "trip_history"
MONTHLY_RIDERSHIP = "mart_monthly_ridership"


class TripHistory:
    """Trips from all sources, partitioned by ``source`` and trip date, with a quarantine table for bad CSV lines.

    Loading a source overwrites its trips in a single commit without opening other sources' files, so loads can run
    in any order and an interrupted load is safe to rerun.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.trips = warehouse.table(TRIP_HISTORY, partition_by=["source", "trip_date"])
        self.quarantine = warehouse.table(
            f"{TRIP_HISTORY}_quarantine", partition_by="source"
        )

    def load(self, source: str, export: DataFrame | str) -> None:
        """Add or replace a source from typed taps in either schema, or from a path to CSV files with headers."""
        if isinstance(export, DataFrame):
            self.trips.replace_partition(conform_trips(export), source)
            if self.quarantine.exists():
                self.quarantine.replace_partition(
                    self.quarantine.read(dates=()), source
                )
            return
        with scratch_tables(self.warehouse.spark, "history") as write_scratch:
            lines = write_scratch(
                scan_csv(self.warehouse.spark, export).drop("file_order")
            )
            bad_lines = lines.filter("status = 'bad'").select(
                "file_name", "line_text", "reason"
            )
            self.quarantine.replace_partition(bad_lines, source)
            self.trips.replace_partition(
                conform_trips(lines.filter("status = 'good'")), source
            )

    def refresh_mart(self) -> DataFrame:
        """Rebuild the monthly mart from all sources and return its stored rows."""
        return self.warehouse.store(
            MONTHLY_RIDERSHIP, monthly_ridership(self.trips.read())
        )
