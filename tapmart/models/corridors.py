"""Revenue and demand metrics for comparing corridors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapmart.functions.expressions import exprs
from tapmart.operators.lookup import lookup_join
from tapmart.operators.ranking import percentile_ranks


def revenue_per_passenger_km(
    trips: DataFrame, outlier_threshold_km: float = 100
) -> DataFrame:
    """Compute revenue per passenger-kilometre by corridor, over trips with a non-null fare and a positive distance.

    ``is_free`` is true if every non-null fare is 0, and null if all fares are null. Swapped or zeroed coordinates
    produce trips of thousands of kilometres, so the ``suspect_`` columns report the contribution of trips longer
    than ``outlier_threshold_km``.
    """
    return (
        trips.selectExpr(
            "*", "pay_amount IS NOT NULL AND distance_km > 0 AS is_measured"
        )
        .selectExpr(
            "*", f"is_measured AND distance_km > {outlier_threshold_km} AS is_suspect"
        )
        .groupBy("corridor_id")
        .agg(
            *exprs(
                "count(1) AS total_trips",
                "every(pay_amount = 0) AS is_free",
                "count_if(is_measured) AS measured_trips",
                "sum(distance_km) FILTER (WHERE is_measured) AS passenger_km",
                "sum(pay_amount) FILTER (WHERE is_measured) AS measured_revenue",
                "count_if(is_suspect) AS suspect_trips",
                "sum(distance_km) FILTER (WHERE is_suspect) AS suspect_km",
                "sum(pay_amount) FILTER (WHERE is_suspect) AS suspect_revenue",
            )
        )
        .selectExpr("*", "measured_revenue / passenger_km AS revenue_per_km")
    )


def surge_ranks(surge: DataFrame) -> DataFrame:
    """Rank each time slot of the surge mart network-wide, since its demand index is relative to its own corridor.

    ``network_percentile`` ranks the slot's trip count among all slots of all corridors. ``slot_rank`` and
    ``slot_share`` compare it with the other corridors on the same weekday and hour.
    """
    slots = surge.filter("hour_of_day IS NOT NULL").select(
        "corridor_id", "day_of_week", "hour_of_day", "trip_count"
    )
    slot_partition = "PARTITION BY day_of_week, hour_of_day"
    return lookup_join(
        slots, percentile_ranks(slots, "trip_count", "network_percentile"), "trip_count"
    ).selectExpr(
        *slots.columns,
        "network_percentile",
        f"rank() OVER ({slot_partition} ORDER BY trip_count DESC) AS slot_rank",
        f"trip_count / sum(trip_count) OVER ({slot_partition}) AS slot_share",
    )
