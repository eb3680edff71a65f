"""Dashboard panel queries. Each query materializes the mart it needs and reads the panel data from it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapmart.functions.timestamps import TimeLike
from tapmart.models import dashboard
from tapmart.models.marts import (
    CORRIDOR_STATS,
    DAILY_RIDERSHIP,
    STOP_PERFORMANCE,
    SURGE_ANALYSIS,
)
from tapmart.models.staging import CARD_BANKS
from tapmart.operators.union import union_with_label
from tapmart.plans.selectors import Selector
from tapmart.queries.layers import staged_trips, stored_mart
from tapmart.runtime import run_concurrently


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total trips, revenue, corridors and riders."""
    return dashboard.kpis(
        stored_mart(spark, data_dir, DAILY_RIDERSHIP), staged_trips(spark, data_dir)
    )


def dashboard_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide trips and revenue per day."""
    return dashboard.daily_totals(stored_mart(spark, data_dir, DAILY_RIDERSHIP))


def dashboard_recent_trend(
    spark: SparkSession, data_dir: str, as_of: TimeLike = "2023-05-01"
) -> DataFrame:
    """Return network-wide daily trips for the last four weeks, with week-over-week change."""
    return dashboard.recent_trend(
        stored_mart(spark, data_dir, DAILY_RIDERSHIP), as_of=as_of
    )


def dashboard_top_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 busiest corridors for the revenue chart, flagging the top 10 for the trips chart."""
    top_corridors_df = dashboard.top_corridors(
        stored_mart(spark, data_dir, CORRIDOR_STATS)
    )
    return top_corridors_df.selectExpr("*", "position <= 10 AS in_top_ten")


def dashboard_top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 corridors by revenue, which differ from the busiest because some are fare-free."""
    return dashboard.top_corridors(
        stored_mart(spark, data_dir, CORRIDOR_STATS), rank_by="total_revenue"
    )


def dashboard_corridor_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corridor statistics table."""
    return dashboard.corridor_table(stored_mart(spark, data_dir, CORRIDOR_STATS))


def dashboard_completion_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corridors by completion rate in five-point bins."""
    return dashboard.completion_histogram(stored_mart(spark, data_dir, CORRIDOR_STATS))


def dashboard_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stops by performance score in four-point bins."""
    return dashboard.score_histogram(stored_mart(spark, data_dir, STOP_PERFORMANCE))


def dashboard_top_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 stops for the map, flagging the top 20 for the table."""
    top_stops_df = dashboard.top_stops(stored_mart(spark, data_dir, STOP_PERFORMANCE))
    return top_stops_df.selectExpr("*", "position <= 20 AS in_top_twenty")


def dashboard_stop_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score cutoff and the share of boardings and revenue covered for each stop map size."""
    return dashboard.stop_map_coverage(stored_mart(spark, data_dir, STOP_PERFORMANCE))


def selector_value_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered choices for five selectors. Banks fall back to ``CARD_BANKS`` if there is no issuer table."""
    trip_selector = partial(
        Selector,
        "taps",
        where="corridor_id IS NOT NULL",
        default=(),
        time_column="tap_in_time",
    )
    selectors = {
        "stop_names": trip_selector("tap_in_stops_name"),
        "corridors": trip_selector(
            "corridor_id", order_by="max(corridor_name)", descending=True
        ),
        "cards": trip_selector("pay_card_id", order_by="min(tap_in_time)"),
        "recent_stops": trip_selector(
            "tap_in_stops", order_by="max(tap_in_time)", descending=True
        ),
        "banks": Selector("card_issuers", "pay_card_bank", default=CARD_BANKS),
    }
    dfs = run_concurrently(
        spark,
        [partial(selector.choices, spark, data_dir) for selector in selectors.values()],
    )
    return union_with_label("list_name", dict(zip(selectors, dfs)))


def dashboard_network_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network-wide demand index per weekday and hour."""
    return dashboard.network_surge(stored_mart(spark, data_dir, SURGE_ANALYSIS))


def dashboard_corridor_surge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corridor's demand index per labelled weekday and hour."""
    return dashboard.corridor_surge(stored_mart(spark, data_dir, SURGE_ANALYSIS))


def _selector_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.selector_slots(stored_mart(spark, data_dir, SURGE_ANALYSIS))


def dashboard_surge_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday-by-hour matrix for each corridor and for the network."""
    return dashboard.surge_heatmap(_selector_slots(spark, data_dir))


def dashboard_peak_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 busiest weekday-hour slots for each corridor and for the network."""
    return dashboard.peak_slots(_selector_slots(spark, data_dir))


def dashboard_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips by hour of day for each corridor and for the network."""
    return dashboard.hourly_totals(_selector_slots(spark, data_dir))
