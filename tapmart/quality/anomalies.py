"""Detect outliers in aggregated totals, across groups or against each group's own trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tapmart.functions.expressions import Names, as_names, exprs, literal, quoted
from tapmart.functions.numeric import sample_stdev_sql
from tapmart.functions.timestamps import (
    TimeLike,
    period_number,
    period_start,
    wall_time,
)
from tapmart.operators.columns import group_by_expressions
from tapmart.quality.rules import Bounds
from tapmart.runtime import materialize

# Treat a trend as flat below this standard deviation; dividing by a smaller value would only amplify noise.
_MIN_TREND_STDDEV = 1e-6


def group_outliers(
    rows: DataFrame, column: str, by: Names = (), sigmas: float = 3
) -> DataFrame:
    """Return groups whose ``total`` is more than ``sigmas`` standard deviations from the ``mean`` of all totals."""
    totals = group_by_expressions(rows, by).agg(*exprs(f"sum({column}) AS total"))
    totals = materialize(totals.filter("total IS NOT NULL"))
    stats = totals.selectExpr(
        f"struct(avg(total) AS mean, {sample_stdev_sql('total')} AS stdev)"
    ).scalar()
    return (
        totals.withColumn("spread", stats)
        .selectExpr(
            "* EXCEPT (spread)",
            "spread.*",
            "try_divide(total - spread.mean, spread.stdev) AS sigma",
        )
        .filter(f"abs(sigma) > {literal(sigmas)}")
    )


def trend_outliers(
    rows: DataFrame,
    column: str,
    time: str,
    by: Names = (),
    unit: str = "day",
    lookback_periods: int = 1,
    trend_periods: int = 7,
    test_periods: int = 14,
    sigmas: float = 3,
    lowest_sigma: float | None = None,
    highest_sigma: float | None = None,
    take_diffs: bool = True,
    take_logs: bool = True,
    as_of: TimeLike | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Return recent periods in which a group's ``total`` deviates from its moving average.

    ``tested_value`` is the total per ``unit``, by default log-transformed (0 unless positive) and differenced
    with a lag of ``lookback_periods`` observed periods. ``sigma`` is its z-score against the previous
    ``trend_periods`` observed periods. The last ``test_periods`` complete periods before ``as_of`` are tested.
    Window functions run on one aggregated row per period, regardless of group size.
    """
    group_cols = [quoted(name) for name in as_names(by)]
    current_period = period_number(wall_time(as_of, zone), unit)
    period_totals = (
        group_by_expressions(rows, by, period_number(expr(time), unit).alias("period"))
        .agg(*exprs(f"sum({column}) AS total"))
        .filter(col("period") < current_period)
        .selectExpr(
            "*",
            f"{'if(total > 0, ln(total), 0D)' if take_logs else 'coalesce(total, 0D)'} AS level",
        )
    )
    sigma_bounds = Bounds(
        low=-sigmas if lowest_sigma is None else lowest_sigma,
        high=sigmas if highest_sigma is None else highest_sigma,
    )
    return (
        _with_trend_sigma(
            period_totals,
            group_cols,
            lookback_periods if take_diffs else None,
            trend_periods,
        )
        .filter(col("period") >= current_period - test_periods)
        .filter(f"NOT ({sigma_bounds('sigma')})")
        .select(
            *group_cols,
            period_start("period", unit).alias("period_start"),
            "total",
            "tested_value",
            "sigma",
        )
    )


def _with_trend_sigma(
    df: DataFrame, group_cols: list[str], lookback: int | None, trend_periods: int
) -> DataFrame:
    period_window = f"{'PARTITION BY ' + ', '.join(group_cols) if group_cols else ''} ORDER BY period"
    trend_window = (
        f"{period_window} ROWS BETWEEN {trend_periods} PRECEDING AND 1 PRECEDING"
    )
    value_sql = (
        "level"
        if lookback is None
        else f"level - lag(level, {lookback}, 0D) OVER ({period_window})"
    )
    return (
        df.selectExpr("*", f"{value_sql} AS tested_value")
        .selectExpr(
            "*",
            f"tested_value - avg(tested_value) OVER ({trend_window}) AS departure",
            f"stddev_samp(tested_value) OVER ({trend_window}) AS deviation",
        )
        .selectExpr(
            "*",
            f"if(deviation < {literal(_MIN_TREND_STDDEV)}, NULL, departure / deviation) AS sigma",
        )
    )
