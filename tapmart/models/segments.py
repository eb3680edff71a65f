"""Cluster stops by their hourly boarding profiles."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tapmart.functions.expressions import exprs
from tapmart.runtime import run_concurrently, materialize

_HOURS = range(24)

# Training converges once no centroid moves more than tol. The default solver fails when all profiles are identical.
_KMEANS_OPTIONS = {"maxIter": 100, "tol": 1e-3, "solver": "row"}


def hourly_profiles(trips: DataFrame, min_boardings: int = 10) -> DataFrame:
    """Compute each stop's ``profile``, the share of its ``boardings`` in each hour of the day.

    Stops with fewer than ``min_boardings`` timestamped boardings are excluded.
    """
    shares = ", ".join(
        f"sum(if(hour_of_day = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    return (
        trips.filter("tap_in_stop_id IS NOT NULL AND tap_in_time IS NOT NULL")
        .groupBy(*exprs("tap_in_stop_id AS stop_id", "hour_of_day"))
        .count()
        .groupBy("stop_id")
        .agg(*exprs("sum(count) AS boardings", f"array({shares}) AS profile"))
        .filter(col("boardings") >= min_boardings)
    )


def demand_segments(
    trips: DataFrame, num_segments: int = 4, min_boardings: int = 10, num_inits: int = 3
) -> DataFrame:
    """Assign each stop a ``segment`` by k-means on its profile, and compute its distance to the segment centroid.

    k-means can converge to a poor local optimum, so the best of ``num_inits`` initializations is used. Segments
    are numbered from 0 in order of mean boarding hour, which keeps the labels comparable across runs.
    """
    profiles = materialize(hourly_profiles(trips, min_boardings))
    clustered = _with_cluster(profiles, num_segments, num_inits)
    mean_hour = _array_sum_sql("transform(centre, (share, hour) -> share * hour)")
    # There is only one row per segment, so the unpartitioned window and the broadcast are safe.
    centroids = (
        clustered.groupBy("cluster")
        .agg(vector_to_array(Summarizer.mean(col("features"))).alias("centre"))
        .selectExpr(
            "*", f"row_number() OVER (ORDER BY {mean_hour}, cluster) - 1 AS segment"
        )
    )
    squared_distance = _array_sum_sql(
        "zip_with(profile, centre, (own, usual) -> pow(own - usual, 2))"
    )
    return clustered.join(broadcast(centroids), "cluster").selectExpr(
        "stop_id",
        "boardings",
        "segment",
        f"sqrt({squared_distance}) AS centre_distance",
    )


def _array_sum_sql(array_expr: str) -> str:
    return f"aggregate({array_expr}, 0D, (total, item) -> total + item)"


def _with_cluster(profiles: DataFrame, k: int, num_inits: int) -> DataFrame:
    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    if profiles.isEmpty():
        return features_df.withColumn("cluster", lit(0))
    estimators = [
        KMeans(k=k, seed=seed, predictionCol="cluster", **_KMEANS_OPTIONS)
        for seed in range(num_inits)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
