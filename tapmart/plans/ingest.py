"""Ingest a directory of CSV exports as typed raw taps, derive the seeds and build the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapmart.functions.expressions import exprs
from tapmart.models.checks import RAW_VALIDATOR
from tapmart.models.dimensions import extract_corridors, extract_stops
from tapmart.plans.build import Build, build_warehouse
from tapmart.quality.layout import IngestRequirements
from tapmart.runtime import run_concurrently
from tapmart.sources.inputs import publish_view
from tapmart.sources.schemas import CORRIDORS, SOURCE_FIELDS, STOPS
from tapmart.sources.seeds import read_seed, write_seed
from tapmart.sources.tables import Warehouse
from tapmart.sources.tap_csv import scan_csv

RAW_TAPS = "raw_taps"
RAW_LINES = "raw_lines"
RAW_QUARANTINE = "raw_quarantine"
RAW_GATE_RESULTS = "raw_gate_results"


@dataclass(frozen=True)
class CsvLoad:
    """Valid lines as typed ``taps``, quarantined lines with file, reason and ``copies``, and each file's header."""

    taps: DataFrame
    quarantine: DataFrame
    headers: DataFrame

    def audit(self, requirements: IngestRequirements) -> DataFrame:
        """Return the validation report. A column is missing if any file's header lacks it, not if it is just empty."""
        missing_columns = (
            self.headers.selectExpr("explode(absent)").distinct().collect()
        )
        return requirements.audit(
            self.taps, filled_in=[row[0] for row in missing_columns]
        )


@dataclass(frozen=True)
class BootstrapResult:
    """The raw data validation report and the build result, which is ``None`` if validation failed in strict mode."""

    gate: DataFrame
    build: Build | None


def load_csv(warehouse: Warehouse, csv_path: str) -> CsvLoad:
    """Parse CSV exports once into the warehouse and publish the raw taps and the quarantine as views.

    Good and bad lines are partitions of one table, so they are written in one pass and replaced together.
    """
    warehouse.table(RAW_LINES, partition_by="status").replace(
        scan_csv(warehouse.spark, csv_path)
    )
    return open_csv_load(warehouse)


def open_csv_load(warehouse: Warehouse) -> CsvLoad:
    """Read the warehouse's latest CSV load and publish the raw taps and quarantine views."""
    lines = warehouse.read(RAW_LINES)
    taps = lines.filter("status = 'good'").select(
        "file_name", *SOURCE_FIELDS, "file_order"
    )
    bad_lines = (
        lines.filter("status = 'bad'")
        .groupBy("file_name", "line_text", "reason")
        .agg(*exprs("count(1) AS copies"))
    )
    headers = (
        lines.filter("status = 'header'")
        .select("file_name", "line_text", "absent")
        .distinct()
    )
    return CsvLoad(
        publish_view(taps, RAW_TAPS), publish_view(bad_lines, RAW_QUARANTINE), headers
    )


def write_stop_seed(warehouse: Warehouse, stops: DataFrame) -> DataFrame:
    """Overwrite the warehouse's stop seed CSV and read it back."""
    return read_seed(
        warehouse.spark,
        write_seed(stops, f"{warehouse.path}/seeds/stops", "stop_id"),
        STOPS,
    )


def write_corridor_seed(warehouse: Warehouse, corridors: DataFrame) -> DataFrame:
    """Overwrite the warehouse's corridor seed CSV and read it back."""
    seed_dir = write_seed(corridors, f"{warehouse.path}/seeds/corridors", "corridor_id")
    return read_seed(warehouse.spark, seed_dir, CORRIDORS)


def refresh_seeds(warehouse: Warehouse, taps: DataFrame) -> list[DataFrame]:
    """Derive the stops and corridors from raw taps, write both as seed CSVs, and read them back."""
    return run_concurrently(
        warehouse.spark,
        [
            lambda: write_stop_seed(warehouse, extract_stops(taps)),
            lambda: write_corridor_seed(warehouse, extract_corridors(taps)),
        ],
    )


def bootstrap_warehouse(
    warehouse: Warehouse, csv_path: str, strict: bool = False
) -> BootstrapResult:
    """Load and audit CSV exports, derive both dimensions from them, and build the warehouse.

    Every step overwrites its output, so an interrupted run can be completed by rerunning it.
    """
    load_result = load_csv(warehouse, csv_path)
    report = warehouse.store(RAW_GATE_RESULTS, load_result.audit(RAW_VALIDATOR))
    if strict and not report.filter("NOT passed").isEmpty():
        return BootstrapResult(report, None)
    stops, corridors = refresh_seeds(warehouse, load_result.taps)
    return BootstrapResult(
        report, build_warehouse(warehouse, load_result.taps, stops, corridors, strict)
    )
