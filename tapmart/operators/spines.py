"""Number series, date spines and gap filling for time series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, lit

from tapmart.functions.expressions import Names, as_names, exprs, quoted
from tapmart.functions.timestamps import (
    TimeLike,
    add_periods,
    period_number,
    period_start,
    periods_between,
    wall_time,
)

# Maximum number of periods that a single row is exploded into at once.
_SLOTS_PER_BLOCK = 4096


def number_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Return a ``generated_number`` column from 1 to ``upper_bound``, inclusive."""
    if upper_bound <= 0:
        raise ValueError("A series needs a positive upper bound.")
    return spark.range(1, upper_bound + 1).toDF("generated_number")


def _offsets(spark: SparkSession, count: int) -> DataFrame:
    """Return an ``id`` column from 0 to ``count - 1``. The result is empty if ``count`` is not positive."""
    return (
        number_series(spark, max(count, 1))
        .selectExpr("generated_number - 1 AS id")
        .filter(col("id") < count)
    )


def period_spine(
    spark: SparkSession, unit: str, start: TimeLike, end: TimeLike
) -> DataFrame:
    """Return ``date_<unit>`` wall-clock times, one unit apart, from ``start`` up to but excluding ``end``'s period."""
    return _build_spine(spark, unit, wall_time(start), wall_time(end))


def recent_spine(
    spark: SparkSession,
    unit: str,
    periods: int,
    as_of: TimeLike | None = None,
    timezone: str = "UTC",
) -> DataFrame:
    """Return a spine from ``periods`` units before the start of ``as_of``'s day up to the end of that day."""
    as_of_date = wall_time(as_of, timezone).cast("date")
    return _build_spine(
        spark,
        unit,
        add_periods(as_of_date, unit, -periods),
        add_periods(as_of_date, "day", 1),
    )


def _build_spine(
    spark: SparkSession, unit: str, start: Column, end: Column
) -> DataFrame:
    (num_periods,) = _evaluate_constants(spark, periods_between(start, end, unit))
    return _offsets(spark, num_periods).select(
        add_periods(start, unit, col("id")).alias(f"date_{unit}")
    )


def _evaluate_constants(spark: SparkSession, *expressions: Column) -> tuple:
    """Evaluate constant expressions. Spark's constant folding does this without running a job."""
    return tuple(spark.sql("VALUES (0)").select(*expressions).first())


def full_year_date_spine(df: DataFrame, column: str) -> DataFrame:
    """Return a ``date_day`` spine covering every full calendar year in the column's date range."""
    return (
        df.selectExpr(
            f"year(min({column})) AS first_year", f"year(max({column})) AS last_year"
        )
        .selectExpr("explode(sequence(first_year, last_year)) AS year")
        .selectExpr(
            "make_date(year, 1, 1) AS first_day",
            "dayofyear(make_date(year, 12, 31)) AS days",
        )
        .selectExpr("first_day", "explode(sequence(0, days - 1)) AS elapsed")
        .selectExpr("date_add(first_day, elapsed) AS date_day")
    )


def dense_series(
    df: DataFrame,
    time_expr: str,
    unit: str,
    start: TimeLike,
    end: TimeLike,
    measures: Mapping[str, str],
    by: Names = (),
    every: int = 1,
) -> DataFrame:
    """Aggregate ``measures`` by group and period over ``[start, end)``, filling empty periods with 0.

    Periods are ``every`` units long and are identified by ``period_start`` and a 1-based ``period_number``. Every
    group gets every period, even if all its timestamps are null or out of range.
    """
    bounds = (period_number(wall_time(bound), unit) for bound in (start, end))
    start_period, end_period = _evaluate_constants(df.sparkSession, *bounds)
    return dense_numbered_series(
        df, time_expr, unit, range(start_period, end_period, every), measures, by
    )


def dense_numbered_series(
    df: DataFrame,
    time_expr: str,
    unit: str,
    periods: range,
    measures: Mapping[str, str],
    by: Names = (),
) -> DataFrame:
    """Like :func:`dense_series`, but take the period starts as a range of period numbers."""
    by = [quoted(name) for name in as_names(by)]
    event_time = expr(time_expr)
    start_time, end_time = (
        period_start(lit(periods.start + n * periods.step), unit)
        for n in (0, len(periods))
    )
    agg_df = (
        df.filter((event_time >= start_time) & (event_time < end_time))
        .groupBy(
            *by,
            floor(
                (period_number(event_time, unit) - periods.start) / periods.step
            ).alias("_slot"),
        )
        .agg(*exprs(*(f"{sql} AS {quoted(name)}" for name, sql in measures.items())))
    )
    if by:
        # Wrap the join keys in a struct to make the join null-safe.
        group_key = f"struct({', '.join(by)}) AS _group"
        spine_df = _cross_join_slots(
            df.select(*by).distinct().selectExpr(group_key), len(periods)
        )
        agg_df = agg_df.selectExpr(group_key, "_slot", *map(quoted, measures))
    else:
        spine_df = _offsets(df.sparkSession, len(periods)).toDF("_slot")
    return spine_df.join(agg_df, spine_df.columns, "left").select(
        *(["_group.*"] if by else []),
        period_start(col("_slot") * periods.step + periods.start, unit).alias(
            "period_start"
        ),
        *exprs("_slot + 1 AS period_number"),
        *exprs(
            *(f"coalesce({quoted(name)}, 0) AS {quoted(name)}" for name in measures)
        ),
    )


def _cross_join_slots(groups: DataFrame, num_slots: int) -> DataFrame:
    """Return one row per group and slot. Long spines are repartitioned by block to avoid exploding in one task."""
    blocks = groups.selectExpr(
        "*", f"explode(sequence(0L, {num_slots}, {_SLOTS_PER_BLOCK})) AS _from"
    ).filter(f"_from < {num_slots}")
    if num_slots > _SLOTS_PER_BLOCK:
        blocks = blocks.repartition(
            groups.sparkSession.sparkContext.defaultParallelism, *blocks.columns
        )
    last_slot = f"least(_from + {_SLOTS_PER_BLOCK}, {num_slots}) - 1"
    return blocks.selectExpr(
        *groups.columns, f"explode(sequence(_from, {last_slot})) AS _slot"
    )
