"""Datasets for the dashboard panels, computed from the marts rather than from trip-level data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc_nulls_last

from tapmart.functions.dates import weekday_label
from tapmart.functions.expressions import exprs
from tapmart.functions.timestamps import TimeLike, wall_time
from tapmart.models.marts import STOP_PERFORMANCE
from tapmart.operators.calendars import date_dimension
from tapmart.operators.distributions import histogram
from tapmart.operators.ordered import with_row_number, with_running_total
from tapmart.operators.ranking import top_n_rows
from tapmart.operators.spines import recent_spine
from tapmart.operators.union import union_all

_SLOT_COLUMNS = (
    "day_of_week",
    "hour_of_day",
    "day_label",
    "trip_count",
    "demand_index",
)


def kpis(daily: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    """Return the dashboard KPIs as a single row.

    ``summed_daily_riders`` counts a card once per corridor and day. Pass ``trips`` to also get
    ``distinct_riders``, which counts each card once and is the only metric that cannot be derived from the marts.
    """
    kpi_df = daily.selectExpr(
        "coalesce(sum(total_trips), 0) AS total_trips",
        "coalesce(sum(total_revenue), 0) AS total_revenue",
        "count(DISTINCT corridor_id) AS active_corridors",
        "coalesce(sum(unique_riders), 0) AS summed_daily_riders",
    )
    if trips is None:
        return kpi_df
    return kpi_df.withColumn(
        "distinct_riders", trips.selectExpr("count(DISTINCT card_id)").scalar()
    )


def daily_totals(daily: DataFrame) -> DataFrame:
    """Sum trips and revenue per date across all corridors."""
    agg_exprs = exprs(
        "sum(total_trips) AS total_trips",
        "coalesce(sum(total_revenue), 0) AS total_revenue",
    )
    return daily.filter("trip_date IS NOT NULL").groupBy("trip_date").agg(*agg_exprs)


def recent_trend(
    daily: DataFrame, days: int = 28, as_of: TimeLike | None = None, zone: str = "UTC"
) -> DataFrame:
    """Return network-wide trips for the ``days`` complete days before ``as_of``, with the week-over-week change.

    Days without trips are zero-filled, so an outage shows as a dip rather than a gap in the axis.
    """
    dates_through_today = date_dimension(
        recent_spine(daily.sparkSession, "day", days, as_of, zone)
    )
    calendar = dates_through_today.filter(
        col("date_day") < wall_time(as_of, zone).cast("date")
    )
    week_over_week = (
        daily.selectExpr(
            "stack(2, trip_date, total_trips, 0L, trip_date + 7, 0L, total_trips) AS (day, own, earlier)"
        )
        .groupBy(*exprs("day AS date_day"))
        .agg(*exprs("sum(own) AS total_trips", "sum(earlier) AS week_before_trips"))
    )
    return (
        calendar.select("date_day", "day_of_week_name_short", "iso_week_of_year")
        .join(week_over_week, "date_day", "left")
        .fillna(0)
        .withColumnsRenamed(
            {"date_day": "trip_date", "day_of_week_name_short": "day_label"}
        )
        .selectExpr(
            "*",
            "try_divide(100D * (total_trips - week_before_trips), week_before_trips) AS change_pct",
        )
    )


def top_corridors(
    corridors: DataFrame, count: int = 15, rank_by: str = "total_trips"
) -> DataFrame:
    """Return the top ``count`` corridors by ``rank_by``, with their trips and revenue."""
    top_rows = top_n_rows(
        corridors, [desc_nulls_last(rank_by), asc("corridor_id")], count
    )
    return top_rows.select("position", "corridor_id", "total_trips", "total_revenue")


def top_stops(stops: DataFrame, count: int = 200) -> DataFrame:
    """Return the top ``count`` stops by performance score, with their coordinates."""
    top_rows = top_n_rows(stops, STOP_PERFORMANCE.ordering(), count)
    return top_rows.select(
        "position", *STOP_PERFORMANCE.key, "total_boardings", "performance_score"
    )


def stop_map_coverage(stops: DataFrame, step: int = 50) -> DataFrame:
    """Return the last stop shown and the cumulative boardings and revenue for each ``top_n`` on the map slider."""
    # NaN scores rank first, consistent with top_stops.
    with_sort_key = stops.selectExpr(
        "*", "nanvl(-performance_score, double('-inf')) AS reversed_score"
    )
    buckets = (
        with_row_number(with_sort_key, ["reversed_score", *STOP_PERFORMANCE.key])
        .groupBy(*exprs(f"(position + {step - 1}) div {step} * {step} AS top_n"))
        .agg(
            *exprs(
                "max(position) AS stops_shown",
                "max_by(stop_id, position) AS last_stop_id",
                "max_by(performance_score, position) AS last_score",
                "sum(total_boardings) AS boardings",
                "coalesce(sum(total_revenue), 0) AS revenue",
            )
        )
    )
    cumulative = with_running_total(buckets, (), "top_n", "boardings").selectExpr(
        *buckets.columns,
        "weight_before + boardings AS boardings_shown",
        "boardings_shown / weight_total AS boarding_share",
    )
    return with_running_total(cumulative, (), "top_n", "revenue").selectExpr(
        "* EXCEPT (boardings, revenue, weight_before, weight_total)",
        "weight_before + revenue AS revenue_shown",
    )


def corridor_ids(surge: DataFrame) -> DataFrame:
    """Return the sorted distinct corridor IDs for the corridor selector."""
    return surge.select("corridor_id").distinct().orderBy("corridor_id")


def corridor_table(corridors: DataFrame) -> DataFrame:
    """Return corridor statistics with display column names and each corridor's position in the selector."""
    return with_row_number(corridors, "corridor_id").selectExpr(
        "corridor_id AS id",
        "corridor_name AS name",
        "total_trips AS trips",
        "complete_trips AS complete",
        "completion_rate_pct AS completion_pct",
        "unique_riders",
        "avg_distance_km AS avg_dist_km",
        "avg_duration_min AS avg_dur_min",
        "int(position) AS selector_position",
    )


def completion_histogram(corridors: DataFrame, bins: int = 20) -> DataFrame:
    """Count corridors per equal-width bin of completion rate, from 0 to 100."""
    return histogram(corridors, "completion_rate_pct", 0, 100, bins, "corridor_count")


def score_histogram(stops: DataFrame, bins: int = 25) -> DataFrame:
    """Count stops per equal-width bin of performance score. Scores outside 0 to 100 are excluded."""
    return histogram(stops, "performance_score", 0, 100, bins, "stop_count")


def corridor_surge(surge: DataFrame, corridor_id: str | None = None) -> DataFrame:
    """Return the labelled weekday-hour slots for ``corridor_id``, or for every corridor if it is None."""
    filtered = (
        surge
        if corridor_id is None
        else surge.filter(col("corridor_id") == corridor_id)
    )
    return _with_day_label(filtered.filter("hour_of_day IS NOT NULL")).select(
        "corridor_id", *_SLOT_COLUMNS
    )


def network_surge(surge: DataFrame) -> DataFrame:
    """Sum network-wide trips per weekday-hour slot, with a demand index relative to the mean across slots."""
    valid_slots = surge.filter("hour_of_day IS NOT NULL")
    slots = valid_slots.groupBy("day_of_week", "hour_of_day").agg(
        *exprs("sum(trip_count) AS trip_count")
    )
    # The unpartitioned window covers at most 168 rows, one per hour of the week.
    indexed = slots.selectExpr(
        "*", "trip_count / avg(trip_count) OVER () AS demand_index"
    )
    return _with_day_label(indexed).select(*_SLOT_COLUMNS)


def _with_day_label(slots: DataFrame) -> DataFrame:
    return slots.withColumn("day_label", weekday_label("day_of_week"))


def selector_slots(surge: DataFrame) -> DataFrame:
    """Return the slots for every corridor selector option. Network-wide rows have a null ``corridor_id``."""
    return union_all([corridor_surge(surge), network_surge(surge)])


def surge_heatmap(slots: DataFrame) -> DataFrame:
    """Pivot the demand index into hourly columns ``h00`` to ``h23``, per selector option and weekday."""
    hour_exprs = (
        f"max(demand_index) FILTER (WHERE hour_of_day = {hour}) AS h{hour:02d}"
        for hour in range(24)
    )
    return slots.groupBy("corridor_id", "day_label").agg(*exprs(*hour_exprs))


def peak_slots(slots: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` slots by trips per selector option. Ties go to the earlier slot in the week."""
    window_spec = (
        "PARTITION BY corridor_id ORDER BY trip_count DESC, day_of_week, hour_of_day"
    )
    ranked = slots.selectExpr(
        "corridor_id",
        f"row_number() OVER ({window_spec}) AS position",
        "day_label",
        "hour_of_day",
        "trip_count",
        "demand_index",
    )
    return ranked.filter(col("position") <= count)


def hourly_totals(slots: DataFrame) -> DataFrame:
    """Sum trips per selector option and hour of day."""
    return slots.groupBy("corridor_id", "hour_of_day").agg(
        *exprs("sum(trip_count) AS trip_count")
    )
