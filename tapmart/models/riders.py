"""Rider models: card activity, demographics, spend and approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tapmart.functions.expressions import exprs
from tapmart.functions.numeric import safe_add, safe_divide, safe_subtract
from tapmart.operators.union import union_all

# Plausible cardholder age bands, with inclusive bounds.
AGE_BANDS = ((15, 24), (25, 44), (45, 64), (65, 80))

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14


def rider_summary(trips: DataFrame) -> DataFrame:
    """Return one summary row per card, including its most frequently used corridor.

    Trips are pre-aggregated to one row per card, corridor and day. This limits skew from shared cards, and all
    later steps reuse a single shuffle by card.
    """
    time_range = (
        "min(first_tap_in) AS first_tap_in",
        "max(last_tap_in) AS last_tap_in",
    )
    daily_usage = (
        trips.filter("card_id IS NOT NULL")
        .groupBy("card_id", "corridor_id", "trip_date")
        .agg(
            *exprs("count(1) AS trips", "sum(pay_amount) AS spend"),
            *exprs(
                "min(tap_in_time) AS first_tap_in", "max(tap_in_time) AS last_tap_in"
            ),
        )
        .repartition("card_id")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY card_id, trip_date ORDER BY corridor_id) AS turn",
        )
    )
    corridor_usage = daily_usage.groupBy("card_id", "corridor_id").agg(
        *exprs(
            "sum(trips) AS trips",
            "count(if(turn = 1, trip_date, NULL)) AS days",
            "sum(spend) AS spend",
            *time_range,
        )
    )
    return corridor_usage.groupBy("card_id").agg(
        *exprs(
            "sum(trips) AS total_trips",
            "sum(days) AS active_days",
            "count(1) AS corridors_used",
            *time_range,
        ),
        *exprs(
            "sum(spend) AS total_spend",
            "min_by(corridor_id, (-trips, corridor_id)) AS main_corridor_id",
        ),
    )


def rider_demographics(trips: DataFrame) -> DataFrame:
    """Count trips and riders per corridor, sex and age band, using the rider's age in the year of the trip."""
    when_clauses = " ".join(
        f"WHEN age BETWEEN {low} AND {high} THEN '{low}-{high}'"
        for low, high in AGE_BANDS
    )
    age_band_expr = f"CASE WHEN age IS NULL THEN 'unknown' {when_clauses} ELSE 'implausible' END AS age_band"
    return (
        trips.selectExpr("*", "year(trip_date) - bigint(birth_year) AS age")
        .groupBy(*exprs("corridor_id", "card_sex", age_band_expr))
        .agg(
            *exprs("count(1) AS trip_count", "count(DISTINCT card_id) AS unique_riders")
        )
        .selectExpr(
            "*",
            "trip_count / sum(trip_count) OVER (PARTITION BY corridor_id) AS trip_share",
        )
    )


def compare_spend(current: DataFrame, prior: DataFrame) -> DataFrame:
    """Compare each card's spend across two raw tap exports, adding the total, change and ratio."""
    fares = union_all(
        taps.filter("pay_card_id IS NOT NULL").selectExpr(
            "pay_card_id", f"double(pay_amount) AS {name}"
        )
        for name, taps in (("current", current), ("prior", prior))
    )
    spend = fares.groupBy("pay_card_id").agg(
        *exprs("sum(current) AS current_spend", "sum(prior) AS prior_spend")
    )
    return spend.withColumns(
        {
            "total_spend": safe_add("current_spend", "prior_spend"),
            "spend_change": safe_subtract("current_spend", "prior_spend"),
            "spend_ratio": safe_divide("current_spend", "prior_spend"),
        }
    )


def rider_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a mergeable HyperLogLog sketch of card IDs per corridor and day."""
    # Hash the ID first because HLL sketches ignore empty strings, which are valid card IDs.
    card_hash = "if(card_id IS NULL, NULL, xxhash64(card_id))"
    return (
        trips.filter("trip_date IS NOT NULL")
        .groupBy("corridor_id", "trip_date")
        .agg(
            *exprs(
                "count(1) AS trip_count",
                f"hll_sketch_agg({card_hash}, {SKETCH_PRECISION}) AS cards",
            )
        )
    )


def estimate_riders(sketches: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct riders per corridor and day, per corridor, per day and overall."""
    estimates = sketches.cube("corridor_id", "trip_date").agg(
        *exprs(
            "array('corridor_day', 'corridor', 'day', 'all')[int(grouping_id())] AS level_name",
            "sum(trip_count) AS trip_count",
            "hll_sketch_estimate(hll_union_agg(cards)) AS approx_riders",
        )
    )
    return estimates.select(
        "level_name", "corridor_id", "trip_date", "trip_count", "approx_riders"
    )
