"""Maintain corridor name history across exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from tapmart.models.dimensions import corridor_name_history, daily_corridor_names
from tapmart.operators.ranking import deduplicate
from tapmart.sources.tables import Warehouse

DAILY_NAMES = "corridor_daily_names"
NAME_HISTORY = "corridor_name_history"


def update_name_history(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Upsert daily corridor names from dated trips, then rebuild and return the stored name history.

    History versions are derived from one stored name per corridor and day. Earlier exports therefore do not
    need to be reread, later exports can correct past dates, and reruns are idempotent.
    """
    daily_table = warehouse.table(DAILY_NAMES)
    daily_names = daily_corridor_names(trips)
    if daily_table.exists():
        combined = (
            daily_table.read()
            .withColumn("is_new", lit(False))
            .union(daily_names.withColumn("is_new", lit(True)))
        )
        daily_names = deduplicate(
            combined, ["corridor_id", "trip_date"], [desc("is_new")]
        ).drop("is_new")
    daily_table.replace(daily_names)
    return warehouse.store(NAME_HISTORY, corridor_name_history(daily_table.read()))
