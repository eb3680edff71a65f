"""Serving layer for a built warehouse: dashboard panels and views for SQL users."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tapmart.models import dashboard
from tapmart.models.checks import (
    STG_CORRIDORS,
    STG_STOPS,
    STG_TRANSACTIONS,
    TRIPS_ENRICHED,
)
from tapmart.models.marts import (
    CORRIDOR_STATS,
    DAILY_RIDERSHIP,
    STOP_PERFORMANCE,
    SURGE_ANALYSIS,
    Mart,
)
from tapmart.models.staging import stage_corridors, stage_stops, stage_transactions
from tapmart.models.trips import enrich_trips
from tapmart.plans.build import DIM_CORRIDORS, DIM_STOPS
from tapmart.plans.ingest import RAW_LINES, open_csv_load
from tapmart.sources.inputs import publish_view
from tapmart.sources.tables import Warehouse


@dataclass(frozen=True)
class Panel:
    """A dashboard panel's query function, SQL sort expression and source mart.

    A panel without a mart is computed from the time slots filtered by the corridor selector.
    """

    draw: Callable[..., DataFrame]
    order: str
    mart: Mart | None = None


PANELS = {
    "kpis": Panel(dashboard.kpis, "total_trips", DAILY_RIDERSHIP),
    "daily-totals": Panel(dashboard.daily_totals, "trip_date", DAILY_RIDERSHIP),
    "recent-trend": Panel(dashboard.recent_trend, "trip_date", DAILY_RIDERSHIP),
    "top-corridors": Panel(dashboard.top_corridors, "position", CORRIDOR_STATS),
    "top-earners": Panel(
        partial(dashboard.top_corridors, rank_by="total_revenue"),
        "position",
        CORRIDOR_STATS,
    ),
    "corridor-table": Panel(dashboard.corridor_table, "(-trips, id)", CORRIDOR_STATS),
    "completion-histogram": Panel(
        dashboard.completion_histogram, "bin", CORRIDOR_STATS
    ),
    "top-stops": Panel(dashboard.top_stops, "position", STOP_PERFORMANCE),
    "map-coverage": Panel(dashboard.stop_map_coverage, "top_n", STOP_PERFORMANCE),
    "score-histogram": Panel(dashboard.score_histogram, "bin", STOP_PERFORMANCE),
    "corridor-ids": Panel(dashboard.corridor_ids, "corridor_id", SURGE_ANALYSIS),
    "slots": Panel(lambda slots: slots, "(day_of_week, hour_of_day)"),
    "heatmap": Panel(
        dashboard.surge_heatmap, "find_in_set(day_label, 'Mon,Tue,Wed,Thu,Fri,Sat,Sun')"
    ),
    "peak-slots": Panel(dashboard.peak_slots, "position"),
    "hourly-totals": Panel(dashboard.hourly_totals, "hour_of_day"),
}


def serve_panel(
    warehouse: Warehouse,
    name: str,
    corridor_id: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Return the data for one of :data:`PANELS` in display order.

    Without ``corridor_id``, a selector panel covers the whole network. ``count`` limits the rows of a ``top-`` panel.
    """
    if name not in PANELS:
        raise ValueError(f"Unknown panel {name!r}; choose from {', '.join(PANELS)}.")
    if count is not None and (count < 1 or not name.startswith("top-")):
        raise ValueError("Only the top- panels take a count, and it must be positive.")
    panel = PANELS[name]
    build_panel = partial(panel.draw, count=count) if count else panel.draw
    if panel.mart is None:
        slots = dashboard.selector_slots(warehouse.read(SURGE_ANALYSIS.name))
        df = slots.filter(col("corridor_id").eqNullSafe(corridor_id))
    elif corridor_id is None:
        df = warehouse.read(panel.mart.name)
    else:
        raise ValueError(f"The {name} panel always shows the whole network.")
    return build_panel(df).orderBy(expr(panel.order))


def register_warehouse_views(
    warehouse: Warehouse, taps: DataFrame | None = None
) -> None:
    """Register a warehouse's tables and views in a new session. The trip views require ``taps`` or a CSV load."""
    tables = {
        name: publish_view(warehouse.read(name), name)
        for name in warehouse.table_names()
    }
    if not tables:
        raise FileNotFoundError(f"No tables at {warehouse.path}")
    if DIM_STOPS in tables:
        publish_view(stage_stops(tables[DIM_STOPS]), STG_STOPS)
    if DIM_CORRIDORS in tables:
        publish_view(stage_corridors(tables[DIM_CORRIDORS]), STG_CORRIDORS)
    if taps is None and RAW_LINES in tables:
        taps = open_csv_load(warehouse).taps
    if taps is not None:
        transactions = publish_view(stage_transactions(taps), STG_TRANSACTIONS)
        publish_view(enrich_trips(transactions), TRIPS_ENRICHED)
