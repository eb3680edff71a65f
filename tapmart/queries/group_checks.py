"""Data quality checks on aggregates by corridor, day and stop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapmart.functions.timestamps import TimeLike
from tapmart.models.trips import duration_minutes
from tapmart.operators.union import union_all
from tapmart.quality import anomalies, metrics
from tapmart.quality.rules import Bounds, measure
from tapmart.queries.layers import raw_trips
from tapmart.sources.inputs import read_table


def check_group_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each corridor's fare statistics are within bounds."""
    bounds_by_stat = {
        "min": Bounds(low=0),
        "max": Bounds(high=20_000),
        "sum": Bounds(low=0, strict=True),
        "mean": Bounds(0, 10_000),
        "stdev": Bounds(high=2499),
    }
    rules = {
        name: metrics.statistic(name, "pay_amount", bounds)
        for name, bounds in bounds_by_stat.items()
    }
    return measure(raw_trips(spark, data_dir), rules, "corridor_id")


def check_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the median and upper quartile of trip duration are within bounds per corridor and direction."""
    trips = raw_trips(spark, data_dir).withColumn(
        "minutes", duration_minutes(col("tap_out_stops").isNotNull())
    )
    rules = {"median": (0.5, Bounds(10, 45)), "upper_quartile": (0.75, Bounds(high=60))}
    return metrics.check_quantiles(
        trips, "minutes", rules, ["corridor_id", "direction"]
    )


def check_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the cardinality of riders, directions, stops, banks and fares per corridor."""
    rider_rules = {
        "riders": metrics.statistic(
            "distinct_count", "pay_card_id", Bounds(10, 100_000)
        ),
        "rider_share": metrics.statistic(
            "distinct_share", "pay_card_id", Bounds(0.05, 0.9)
        ),
    }
    cardinality_rules = {
        "directions": metrics.statistic(
            "distinct_count", "direction", Bounds.exactly(2)
        ),
        "stops": metrics.statistic(
            "distinct_count", "tap_in_stops", Bounds(low=5, strict=True)
        ),
        "banks": metrics.statistic(
            "distinct_count", "lower(pay_card_bank)", Bounds(high=7, strict=True)
        ),
        "fares": metrics.not_constant("pay_amount"),
    }
    trips = raw_trips(spark, data_dir)
    # Spark expands its input once per distinct count, so deduplicate the low-cardinality columns first.
    distinct_df = trips.select(
        "corridor_id", "direction", "tap_in_stops", "pay_card_bank", "pay_amount"
    ).distinct()
    return measure(trips, rider_rules, "corridor_id").union(
        measure(distinct_df, cardinality_rules, "corridor_id")
    )


def check_column_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corridor-days where trips with an exit stop and trips without an exit time do not sum to the total."""
    components = {
        "with_exit_stop": "int(tap_out_stops IS NOT NULL)",
        "without_exit_time": "int(tap_out_time IS NULL)",
    }
    aggs = {name: f"sum({expr})" for name, expr in components.items()} | {
        "total_trips": "count(1)"
    }
    rule = metrics.totals_add_up(components.values(), total="1")
    return metrics.find_failing_groups(
        raw_trips(spark, data_dir), rule, ["corridor_id", "trip_date"], aggs
    ).drop("observed")


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the row counts of stops, corridors, trips and each corridor-day are within bounds."""
    trips = raw_trips(spark, data_dir)
    expectations = {
        "stops_size": (read_table(spark, data_dir, "stops"), Bounds.exactly(5250), ()),
        "corridors_size": (
            read_table(spark, data_dir, "corridors"),
            Bounds.exactly(221),
            (),
        ),
        "trips_size": (trips, Bounds(low=180_000, strict=True), ()),
        "corridor_day": (trips, Bounds(2, 10_000), ("corridor_id", "trip_date")),
    }
    counts = union_all(
        measure(df, {name: metrics.row_count(bounds)}, by)
        for name, (df, bounds, by) in expectations.items()
    )
    return counts.selectExpr(
        "metric AS check_name",
        "corridor_id",
        "trip_date",
        "bigint(observed) AS row_count",
        "passed",
    )


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the corridor name, stop and fare columns are at least 95% complete per corridor."""
    columns = ["corridor_name", "tap_in_stops", "tap_out_stops", "pay_amount"]
    return metrics.completeness(
        raw_trips(spark, data_dir), columns, Bounds(low=0.95), "corridor_id"
    )


def anomaly_group_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boarding stops whose revenue is more than three standard deviations from the mean across stops."""
    boardings = raw_trips(spark, data_dir).filter("tap_in_stops IS NOT NULL")
    outliers = anomalies.group_outliers(boardings, "pay_amount", "tap_in_stops")
    return outliers.toDF("stop_id", "revenue", "mean_revenue", "stdev_revenue", "sigma")


def anomaly_moving_sigma(
    spark: SparkSession, data_dir: str, as_of: TimeLike = "2023-05-01"
) -> DataFrame:
    """Find days in the last two weeks when a corridor's revenue change was an outlier against its own trend."""
    trips = raw_trips(spark, data_dir)
    outliers = anomalies.trend_outliers(
        trips, "pay_amount", "trip_date", "corridor_id", as_of=as_of
    )
    return outliers.selectExpr(
        "corridor_id",
        "date(period_start) AS trip_date",
        "total AS revenue",
        "tested_value AS log_change",
        "sigma",
    )
