"""Helpers that load the raw, staged, enriched and mart layers from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapmart.models.marts import CORRIDOR_STATS, Mart
from tapmart.models.staging import stage_transactions
from tapmart.models.trips import enrich_trips, with_duration, with_time_slot
from tapmart.plans.build import store_mart
from tapmart.runtime import scratch_folder
from tapmart.sources.inputs import read_table
from tapmart.sources.tables import Warehouse
from tapmart.sources.tap_csv import restore_csv_files


def raw_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw tap export."""
    return read_table(spark, data_dir, "taps")


def restored_csv_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived lines as CSV files in a scratch directory and return its path."""
    csv_dir = scratch_folder(spark, "csv")
    restore_csv_files(read_table(spark, data_dir, "tap_lines"), csv_dir)
    return csv_dir


def build_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the input tables for a warehouse build: taps, stops and corridors."""
    return [
        read_table(spark, data_dir, name) for name in ("taps", "stops", "corridors")
    ]


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw taps with a non-null corridor, adding a ``trip_date`` column."""
    return (
        raw_taps(spark, data_dir)
        .filter("corridor_id IS NOT NULL")
        .selectExpr("*", "date(tap_in_time) AS trip_date")
    )


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return taps with a non-null corridor, renamed and cast to the staging schema."""
    return stage_transactions(raw_taps(spark, data_dir))


def dated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with date, hour and weekday columns."""
    return with_time_slot(staged_trips(spark, data_dir))


def timed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with their duration."""
    return with_duration(staged_trips(spark, data_dir))


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged trips with all derived columns."""
    return enrich_trips(staged_trips(spark, data_dir))


def stored_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    """Build one mart in a scratch warehouse and read it back."""
    # The other marts don't use duration or distance. Spark would prune those columns, but only after planning them.
    load_trips = enriched_trips if mart is CORRIDOR_STATS else dated_trips
    return store_mart(Warehouse.scratch(spark), mart, load_trips(spark, data_dir))
