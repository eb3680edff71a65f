"""Exact quantiles and histograms."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from tapmart.functions.expressions import Names, exprs, literal, quoted
from tapmart.functions.numeric import equal_width_band
from tapmart.operators.columns import group_by_expressions
from tapmart.operators.ordered import with_running_total


def quantiles(
    df: DataFrame, column: str, fractions: Mapping[str, float], by: Names = ()
) -> DataFrame:
    """Compute each group's ``value_count`` and one exact, linearly interpolated quantile per named fraction.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory. This derives the
    quantiles from cumulative value counts instead, which scales to groups of any size.
    """
    counts = group_by_expressions(df, by, *exprs(f"{column} AS value")).agg(
        *exprs("count(1) AS frequency")
    )
    return quantiles_from_counts(counts, fractions, by)


def quantiles_from_counts(
    counts: DataFrame, fractions: Mapping[str, float], by: Names = ()
) -> DataFrame:
    """Compute :func:`quantiles` from pre-aggregated input: one row per group and ``value``, with its ``frequency``."""
    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("Quantile fractions must lie between 0 and 1.")
    cumulative = with_running_total(
        counts, by, "value", "if(value IS NULL, 0, frequency)"
    )
    agg_exprs = (
        f"{_interpolated_quantile_sql(fraction)} AS {quoted(name)}"
        for name, fraction in fractions.items()
    )
    return group_by_expressions(cumulative, by).agg(
        *exprs("coalesce(max(weight_total), 0) AS value_count", *agg_exprs)
    )


def _interpolated_quantile_sql(fraction: float) -> str:
    position = f"{literal(float(fraction))} * (weight_total - 1)"
    lower = f"max(double(value)) FILTER (WHERE weight_before <= floor({position}))"
    upper = f"max(double(value)) FILTER (WHERE weight_before <= ceil({position}))"
    return f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * max({position} - floor({position})))"


def histogram(
    df: DataFrame, column: str, low: float, high: float, bins: int, count_column: str
) -> DataFrame:
    """Count rows per equal-width bin of ``[low, high]``, including empty bins. The last bin includes ``high``."""
    in_range = df.filter(col(column).between(low, high))
    binned = in_range.select(
        least(equal_width_band(column, low, high, bins), lit(bins)), lit(1)
    )
    zero_counts = df.sparkSession.range(1, bins + 1, 1, 1).selectExpr(
        "id AS bin", "0 AS weight"
    )
    start = literal(float(low))
    width = literal((high - low) / bins)
    return (
        zero_counts.union(binned)
        .groupBy("bin")
        .agg(F.sum("weight").alias(count_column))
        .selectExpr(
            "int(bin) AS bin",
            f"{start} + {width} * (bin - 1) AS bin_start",
            f"{start} + {width} * bin AS bin_end",
            quoted(count_column),
        )
    )
