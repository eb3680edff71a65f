"""Table maintenance and backfill jobs, each run end to end from an empty state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tapmart.functions.timestamps import TimeLike, wall_time
from tapmart.models.dimensions import backfill_trips
from tapmart.plans.history import TripHistory
from tapmart.plans.incremental import IncrementalDailyMart
from tapmart.plans.publish import publish_validated
from tapmart.plans.restatement import RestatedMarts
from tapmart.plans.snapshots import update_name_history
from tapmart.plans.upsert import CurrentTransactions
from tapmart.queries.layers import (
    dated_trips,
    raw_taps,
    restored_csv_folder,
    staged_trips,
)
from tapmart.sources.inputs import read_table
from tapmart.sources.tables import Warehouse


def daily_mart_incremental(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[TimeLike] = ("2023-04-15", "2023-04-29"),
) -> DataFrame:
    """Build the daily mart incrementally, with one batch per ``loaded_at`` cutoff and one for the remaining rows."""
    mart = IncrementalDailyMart(Warehouse.scratch(spark))
    pending_taps = raw_taps(spark, data_dir)
    for load_no, cutoff in enumerate(cutoffs, 1):
        is_before_cutoff = pending_taps.loaded_at < wall_time(cutoff)
        mart.apply_load(pending_taps.filter(is_before_cutoff), load_no)
        pending_taps = pending_taps.filter(~is_before_cutoff)
    mart.apply_load(pending_taps, len(cutoffs) + 1)
    return mart.read()


def taps_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the export and return the current record for each transaction."""
    transactions = CurrentTransactions(Warehouse.scratch(spark))
    transactions.initialize(raw_taps(spark, data_dir))
    transactions.merge(read_table(spark, data_dir, "taps_feed"))
    return transactions.read()


def marts_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four marts from the export, restate them from the feed, and return the change log."""
    marts = RestatedMarts(Warehouse.scratch(spark))
    marts.initialize(raw_taps(spark, data_dir))
    marts.apply(read_table(spark, data_dir, "taps_feed"))
    return marts.log.read().drop("update_no")


def monthly_history_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly trips and new and returning riders per corridor across three exports with different schemas."""
    history = TripHistory(Warehouse.scratch(spark))
    for source in ("taps_prior", "taps"):
        history.load(source, read_table(spark, data_dir, source))
    if not read_table(spark, data_dir, "tap_lines").isEmpty():
        history.load("tap_lines", restored_csv_folder(spark, data_dir))
    return history.refresh_mart()


def corridor_name_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the name history of each corridor."""
    return update_name_history(Warehouse.scratch(spark), dated_trips(spark, data_dir))


def trips_dimension_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each trip's corridor name and boarding stop from the dimension tables."""
    stops, corridors = (
        read_table(spark, data_dir, name) for name in ("stops", "corridors")
    )
    return backfill_trips(staged_trips(spark, data_dir), stops, corridors).select(
        "line_no",
        "corridor_id",
        "corridor_name",
        "stop_id",
        "stop_id_source",
        "stop_lat",
        "stop_lon",
    )


def trips_validated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid taps, quarantine invalid ones, and return row counts from the written tables."""
    return publish_validated(
        Warehouse.scratch(spark), raw_taps(spark, data_dir)
    ).summary()
