"""Stop scoring and clustering."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tapmart.functions.expressions import exprs
from tapmart.functions.numeric import sample_stdev_sql
from tapmart.operators.lookup import lookup_join
from tapmart.operators.proximity import proximity_clusters
from tapmart.operators.ranking import percentile_ranks
from tapmart.runtime import run_concurrently, materialize

WALKING_DISTANCE_KM = 0.25


def _stop_totals(trips: DataFrame) -> DataFrame:
    return (
        trips.filter("tap_in_stop_id IS NOT NULL")
        .groupBy(*exprs("tap_in_stop_id AS stop_id"))
        .agg(
            *exprs(
                "count(1) AS total_boardings",
                "coalesce(sum(pay_amount), 0) AS total_revenue",
            )
        )
    )


def score_stops_by_rank(trips: DataFrame) -> DataFrame:
    """Score stops by percentile rank and z-score, which are less sensitive to an outlier than a 0-100 scale."""
    stop_totals = materialize(_stop_totals(trips))
    volume_ranks, revenue_ranks = run_concurrently(
        trips.sparkSession,
        [
            partial(
                percentile_ranks, stop_totals, "total_boardings", "volume_percentile"
            ),
            partial(
                percentile_ranks, stop_totals, "total_revenue", "revenue_percentile"
            ),
        ],
    )
    stats = stop_totals.selectExpr(
        f"struct(avg(total_boardings) AS mean, {sample_stdev_sql('total_boardings')} AS stdev)"
    )
    return (
        # The join keys are skewed: many stops share a total, such as a revenue of 0.
        lookup_join(
            lookup_join(stop_totals, volume_ranks, "total_boardings"),
            revenue_ranks,
            "total_revenue",
        )
        .withColumn("spread", stats.scalar())
        .selectExpr(
            *stop_totals.columns,
            "volume_percentile",
            "revenue_percentile",
            "(volume_percentile + revenue_percentile) / 2 AS rank_score",
            "try_divide(total_boardings - spread.mean, spread.stdev) AS volume_z",
        )
    )


def find_interchanges(
    stops: DataFrame, trips: DataFrame, radius_km: float = WALKING_DISTANCE_KM
) -> DataFrame:
    """Cluster ``stops`` by walking distance and return each stop with its cluster's id, size and boardings."""
    members = materialize(
        proximity_clusters(stops, "stop_id", radius_km)
        .join(_stop_totals(trips), "stop_id", "left")
        .select("stop_id", "cluster_id", "total_boardings")
    )
    clusters = members.groupBy("cluster_id").agg(
        *exprs(
            "count(1) AS cluster_size",
            "coalesce(sum(total_boardings), 0) AS cluster_boardings",
        )
    )
    return lookup_join(members, clusters, "cluster_id").select(
        "stop_id", "cluster_id", "cluster_size", "cluster_boardings"
    )
