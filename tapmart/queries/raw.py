"""Ingestion, profiling and auditing of raw exports, and extraction of dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapmart.models.checks import RAW_VALIDATOR, profile_raw_taps
from tapmart.models.dimensions import extract_corridors, extract_stops
from tapmart.models.marts import DAILY_RIDERSHIP
from tapmart.operators.union import union_with_label
from tapmart.plans.build import load_corridors, load_stops
from tapmart.plans.ingest import (
    RAW_TAPS,
    bootstrap_warehouse,
    load_csv,
    write_corridor_seed,
    write_stop_seed,
)
from tapmart.quality import layout
from tapmart.queries.layers import raw_taps, restored_csv_folder
from tapmart.runtime import run_concurrently
from tapmart.sources.inputs import publish_view, read_as_found, read_table
from tapmart.sources.tables import Warehouse
from tapmart.sources.tap_csv import detect_header_drift


def raw_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid records of the archived CSV files as typed taps, each with its source file."""
    return load_csv(
        Warehouse.scratch(spark), restored_csv_folder(spark, data_dir)
    ).taps.drop("file_order")


def raw_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined CSV lines with their rejection reasons, so depots can correct and resubmit them."""
    return load_csv(
        Warehouse.scratch(spark), restored_csv_folder(spark, data_dir)
    ).quarantine


def csv_to_marts_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full warehouse from only the archived CSV files and return the daily mart."""
    build = bootstrap_warehouse(
        Warehouse.scratch(spark), restored_csv_folder(spark, data_dir)
    ).build
    return DAILY_RIDERSHIP.ordered(build.models[DAILY_RIDERSHIP.name])


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between each archived file's header and the 22 expected source fields."""
    return detect_header_drift(read_table(spark, data_dir, "tap_lines"))


def raw_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the export as the ``raw_taps`` view and report its size and time range."""
    return profile_raw_taps(publish_view(raw_taps(spark, data_dir), RAW_TAPS))


def raw_verify_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the current and prior monthly exports meet the volume and completeness thresholds for a build."""
    audits = {
        name: RAW_VALIDATOR.audit(read_as_found(spark, data_dir, name))
        for name in ("taps", "taps_prior")
    }
    return union_with_label("table_name", audits).drop("detail")


def table_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the four tap tables against the same schema rules and report their volume."""
    table_names = ("taps", "taps_feed", "taps_mirror", "taps_prior")
    tables = {name: read_as_found(spark, data_dir, name) for name in table_names}
    rules = {
        "id_first": layout.column_exists("trans_id", position=1),
        "contains": layout.has_columns(["corridor_id", "tap_in_time", "tap_out_time"]),
        "no_holder_name": layout.lacks_columns("pay_card_name"),
        "same_set": layout.columns_match(tables["taps_mirror"].columns),
        "same_order": layout.columns_match(tables["taps_mirror"].columns, ordered=True),
        "count_equal": layout.column_count(24, 24),
        "count_between": layout.column_count(10, 24),
        "count_as_other": layout.column_count_matches(tables["taps"]),
        "fare_type": layout.column_type("pay_amount", "double"),
        "direction_type": layout.column_type("direction", ["int", "bigint"]),
    }
    return union_with_label(
        "table_name",
        {name: layout.audit_schema(df, rules) for name, df in tables.items()},
    )


def seed_stops_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the stop dimension from the taps, write it as a sorted CSV seed and read it back."""
    return write_stop_seed(
        Warehouse.scratch(spark), extract_stops(raw_taps(spark, data_dir))
    )


def seed_corridors_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the corridor dimension from the taps, write it as a sorted CSV seed and read it back."""
    return write_corridor_seed(
        Warehouse.scratch(spark), extract_corridors(raw_taps(spark, data_dir))
    )


def seeds_load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both dimensions as CSV seeds, load them into tables and return the union of their staging views."""
    warehouse = Warehouse.scratch(spark)
    stops, corridors = run_concurrently(
        spark,
        [
            lambda: load_stops(
                warehouse,
                write_stop_seed(warehouse, read_table(spark, data_dir, "stops")),
            ),
            lambda: load_corridors(
                warehouse,
                write_corridor_seed(
                    warehouse, read_table(spark, data_dir, "corridors")
                ),
            ),
        ],
    )
    dimensions = {
        "stops": stops.toDF("id", "name", "lat", "lon"),
        "corridors": corridors.toDF("id", "name"),
    }
    return union_with_label("dimension", dimensions)
