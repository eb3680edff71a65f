"""Data freshness checks for a table or each of its groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from tapmart.functions.expressions import Names
from tapmart.functions.timestamps import TimeLike, add_periods, wall_time
from tapmart.operators.columns import group_by_expressions


def freshness(
    rows: DataFrame,
    column: str,
    unit: str,
    interval: int,
    by: Names = (),
    as_of: TimeLike | None = None,
    zone: str = "UTC",
    ignore_future: bool = False,
    whole_days: bool = False,
) -> DataFrame:
    """Return each group's ``most_recent`` value, flagged ``stale`` if over ``interval`` units before ``as_of``.

    By default, all rows are included and a table with no timestamps is not stale. ``ignore_future`` excludes
    rows after ``as_of`` (e.g. from clock skew) and treats a table with no remaining timestamps as stale.
    ``whole_days`` compares dates only.
    """
    event_time = expr(column)
    reference_time = wall_time(as_of, zone)
    cutoff = add_periods(reference_time, unit, -interval)
    if ignore_future:
        rows = rows.filter(event_time <= reference_time)
    if whole_days:
        event_time = event_time.cast("date")
        cutoff = cutoff.cast("date")
    latest_df = group_by_expressions(rows, by).agg(
        F.max(event_time).alias("most_recent")
    )
    return latest_df.withColumn(
        "stale", coalesce(col("most_recent") < cutoff, lit(ignore_future))
    )
