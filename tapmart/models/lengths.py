"""Trip duration and distance distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tapmart.functions.expressions import exprs
from tapmart.functions.geo import KM_PER_MILE, haversine_distance
from tapmart.functions.numeric import equal_width_band
from tapmart.models.trips import COORDINATES
from tapmart.operators.distributions import quantiles_from_counts

# Accuracy for percentile_approx. The relative rank error is at most 1 / accuracy, or 0.1%.
_QUANTILE_ACCURACY = 1000


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact duration percentiles per corridor, along with the network-wide median."""
    counts = trips.groupBy(*exprs("corridor_id", "duration_min AS value")).count()
    # Trips never have a null corridor_id, so null can mark the network-wide rows.
    with_network = (
        counts.selectExpr(
            "explode(array(corridor_id, NULL)) AS corridor_id", "value", "count"
        )
        .groupBy("corridor_id", "value")
        .agg(*exprs("sum(count) AS frequency"))
    )
    quantiles = quantiles_from_counts(
        with_network,
        {"median_min": 0.5, "p90_min": 0.9, "p99_min": 0.99},
        "corridor_id",
    )
    network_median = (
        quantiles.filter("corridor_id IS NULL").select("median_min").scalar()
    )
    corridors = quantiles.filter("corridor_id IS NOT NULL").withColumnRenamed(
        "value_count", "timed_trips"
    )
    return corridors.withColumn("network_median_min", network_median)


def estimate_duration_quantiles(trips: DataFrame) -> DataFrame:
    """Approximate duration quantiles per corridor and network-wide (null ``corridor_id``) using mergeable sketches."""
    quantiles_expr = (
        f"percentile_approx(duration_min, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        trips.filter("duration_min IS NOT NULL")
        .rollup("corridor_id")
        .agg(*exprs("count(1) AS timed_trips", f"{quantiles_expr} AS found"))
        .selectExpr(
            "corridor_id",
            "timed_trips",
            "found[0] AS p50_min",
            "found[1] AS p90_min",
            "found[2] AS p99_min",
        )
    )


def distance_bands(
    trips: DataFrame, max_km: float = 20, num_bands: int = 10
) -> DataFrame:
    """Aggregate trips and revenue per equal-width distance band.

    Trips beyond ``max_km`` go into an overflow band, and trips with an unknown distance get a null band.
    """
    return (
        trips.withColumn("miles", haversine_distance(*COORDINATES))
        .withColumn("km", col("miles") * KM_PER_MILE)
        .groupBy(equal_width_band("km", 0, max_km, num_bands).alias("band"))
        .agg(
            *exprs("count(1) AS trip_count", "sum(pay_amount) AS total_revenue"),
            *exprs("avg(km) AS avg_km", "avg(miles) AS avg_miles"),
        )
    )
