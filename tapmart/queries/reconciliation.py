"""Reconciliation of the taps table against its mirror in a second system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapmart.quality import reconcile
from tapmart.sources.inputs import read_table

_SIDES = ("taps", "mirror")
_MIRRORED_FIELDS = (
    "trans_id",
    "pay_card_bank",
    "corridor_id",
    "tap_in_stops",
    "tap_in_time",
    "pay_amount",
)


def _copies(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("taps", "taps_mirror")]


def reconcile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows present in only one of the two tables, comparing fares to two decimal places."""
    return reconcile.row_differences(
        *_copies(spark, data_dir), _MIRRORED_FIELDS, precision=2
    )


def reconcile_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transaction IDs whose row counts differ between the two tables."""
    differences = reconcile.value_count_differences(
        *_copies(spark, data_dir), "trans_id", sides=_SIDES
    )
    return differences.withColumnRenamed("value", "trans_id")


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corridor-days whose revenue differs by more than 1,000 or more than 1%."""
    taps, mirror = (
        df.selectExpr("*", "date(tap_in_time) AS trip_date")
        for df in _copies(spark, data_dir)
    )
    return reconcile.aggregate_differences(
        taps,
        mirror,
        "sum(pay_amount)",
        by=["corridor_id", "trip_date"],
        tolerance=1000,
        relative_tolerance=0.01,
        name="revenue",
        sides=_SIDES,
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and distinct boarding stop counts per corridor between the two tables."""
    taps, mirror = (
        df.filter("corridor_id IS NOT NULL") for df in _copies(spark, data_dir)
    )
    return reconcile.compare_counts(
        taps, mirror, "corridor_id", distinct={"stops": "tap_in_stops"}, sides=_SIDES
    )
