"""Derive the stop and corridor dimensions from taps and use them to backfill trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from tapmart.functions.expressions import Names, as_names, exprs, quoted
from tapmart.models.trips import with_listed_coordinates
from tapmart.operators.columns import group_by_expressions
from tapmart.operators.lookup import lookup_join
from tapmart.operators.ranking import deduplicate
from tapmart.sources.schemas import STOPS

# Sort columns that reproduce source file order for Parquet exports and CSV loads, respectively.
_EXPORT_ORDER = ("line_no",)
_CSV_ORDER = ("file_order.path", "file_order.split_start", "file_order.ordinal")


def extract_stops(taps: DataFrame, order_by: Names = ()) -> DataFrame:
    """Return the first complete record for each boarding stop, in file order by default."""
    columns = [
        "tap_in_stops",
        "tap_in_stops_name",
        "tap_in_stops_lat",
        "tap_in_stops_lon",
    ]
    return _get_first_complete_records(taps, columns, order_by).toDF(*STOPS)


def extract_corridors(taps: DataFrame, order_by: Names = ()) -> DataFrame:
    """Return each corridor with its first non-null name, in file order by default."""
    return _get_first_complete_records(taps, ["corridor_id", "corridor_name"], order_by)


def _get_first_complete_records(
    taps: DataFrame, columns: list[str], order_by: Names
) -> DataFrame:
    """Deduplicate on ``columns[0]``, returning ``columns`` from the first tap in which all of them are non-null."""
    *prefix, last = order = as_names(
        order_by or (_CSV_ORDER if "file_order" in taps.columns else _EXPORT_ORDER)
    )
    complete_taps = taps.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    # Each key has only a few distinct variants, so a hash pre-aggregation avoids sorting all taps.
    variants = group_by_expressions(complete_taps, [*columns, *prefix]).agg(
        *exprs(f"min({last}) AS {quoted(last)}")
    )
    return deduplicate(
        variants, columns[0], [asc_nulls_last(quoted(name)) for name in order]
    ).select(*columns)


def backfill_trips(
    transactions: DataFrame, stops: DataFrame, corridors: DataFrame
) -> DataFrame:
    """Fill missing corridor names and add ``stop_id``, ``stop_id_source`` and coordinates from ``stops``.

    A missing boarding stop ID is resolved by name only if that name is unique in ``stops``.
    """
    stop_lookup = (
        stops.groupBy(col("stop_name").alias("tap_in_stop_name"))
        .agg(*exprs("min(stop_id) AS named_stop_id", "count(1) AS namesakes"))
        .filter("namesakes = 1")
        .drop("namesakes")
    )
    corridor_lookup = corridors.selectExpr(
        "corridor_id", "corridor_name AS listed_name"
    )
    backfilled = lookup_join(
        lookup_join(transactions, stop_lookup, "tap_in_stop_name"),
        corridor_lookup,
        "corridor_id",
    ).selectExpr(
        "* EXCEPT (corridor_name, listed_name, named_stop_id)",
        "coalesce(corridor_name, listed_name) AS corridor_name",
        "coalesce(tap_in_stop_id, named_stop_id) AS stop_id",
        """CASE WHEN tap_in_stop_id IS NOT NULL THEN 'given'
                WHEN named_stop_id IS NOT NULL THEN 'by_name'
                ELSE 'unresolved' END AS stop_id_source""",
    )
    return with_listed_coordinates(backfilled, stops, "stop_id")


def daily_corridor_names(trips: DataFrame) -> DataFrame:
    """Return the last non-null corridor name by ``line_no`` for each corridor and day."""
    return (
        trips.filter("corridor_name IS NOT NULL AND trip_date IS NOT NULL")
        .groupBy("corridor_id", "trip_date", "corridor_name")
        .agg(*exprs("max(line_no) AS last_line"))
        .groupBy("corridor_id", "trip_date")
        .agg(*exprs("max_by(corridor_name, last_line) AS corridor_name"))
    )


def corridor_name_history(daily_names: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of observed days sharing a name. ``valid_to`` is exclusive."""
    window_spec = "PARTITION BY corridor_id ORDER BY trip_date"
    return (
        daily_names.selectExpr(
            "*",
            f"corridor_name <=> lag(corridor_name) OVER ({window_spec}) AS is_unchanged",
        )
        .filter("NOT is_unchanged")
        .selectExpr(
            "corridor_id",
            f"row_number() OVER ({window_spec}) AS version_no",
            "corridor_name",
            "trip_date AS valid_from",
            f"lead(trip_date) OVER ({window_spec}) AS valid_to",
        )
        .selectExpr("*", "valid_to IS NULL AS is_current")
    )
