"""Checks on aggregate metrics for a table or each of its groups."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tapmart.functions.expressions import Names, as_names, exprs, literal, quoted
from tapmart.functions.numeric import sample_stdev_sql
from tapmart.operators.columns import group_by_expressions
from tapmart.operators.distributions import quantiles
from tapmart.quality.rules import Bounds, MetricRule, evaluate_metrics

# SQL builders for column statistics. All ignore nulls, and distinct counts are exact.
STATISTICS: dict[str, Callable[[str], str]] = {
    "min": "min({})".format,
    "max": "max({})".format,
    "sum": "sum({})".format,
    "mean": "avg({})".format,
    "stdev": sample_stdev_sql,
    "filled_count": "count({})".format,
    "filled_share": "try_divide(count({}), count(1))".format,
    "distinct_count": "count(DISTINCT {})".format,
    "distinct_share": "try_divide(count(DISTINCT {0}), count({0}))".format,
}


def statistic(name: str, column: str, bounds: Bounds) -> MetricRule:
    """Require the named statistic from :data:`STATISTICS` to be within bounds."""
    if name not in STATISTICS:
        raise ValueError(
            f"Unknown statistic {name!r}; choose from {', '.join(STATISTICS)}."
        )
    return MetricRule(STATISTICS[name](column), bounds)


def row_count(bounds: Bounds) -> MetricRule:
    """Require the row count to be within bounds."""
    return MetricRule("count(1)", bounds)


def at_least_one(column: str) -> MetricRule:
    """Require at least one non-null value. An empty table fails."""
    return statistic("filled_count", column, Bounds(low=1))


def not_constant(column: str) -> MetricRule:
    """Require a distinct count other than one. An all-null column passes."""
    return MetricRule(STATISTICS["distinct_count"](column), "{} <> 1".format)


def totals_add_up(columns: Names, total: float | str) -> MetricRule:
    """Require the column sums to add up to a constant or another column's sum. Rows are not compared individually."""
    expected_sql = f"sum({total})" if isinstance(total, str) else literal(total)
    actual_sql = " + ".join(f"sum({column})" for column in as_names(columns))
    return MetricRule(f"{actual_sql} - {expected_sql}", Bounds.exactly(0))


def find_failing_groups(
    df: DataFrame,
    rule: MetricRule,
    by: Names = (),
    extra_aggregates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return groups that violate a rule, with the ``observed`` metric and any named ``extra_aggregates``."""
    extra_exprs = (
        f"{sql} AS {quoted(name)}" for name, sql in (extra_aggregates or {}).items()
    )
    metrics_df = group_by_expressions(df, by).agg(
        *exprs(*extra_exprs, f"{rule.metric} AS observed")
    )
    return metrics_df.filter(f"NOT ({rule.holds('observed')})")


def check_quantiles(
    df: DataFrame,
    column: str,
    rules: Mapping[str, tuple[float, Bounds]],
    by: Names = (),
) -> DataFrame:
    """Check exact quantiles against their bounds per group. ``rules`` maps each name to ``(fraction, bounds)``."""
    quantiles_df = quantiles(
        df, column, {name: fraction for name, (fraction, _) in rules.items()}, by
    )
    return evaluate_metrics(
        quantiles_df, {name: bounds for name, (_, bounds) in rules.items()}, by
    )


def completeness(
    df: DataFrame, columns: Names, bounds: Bounds, by: Names = ()
) -> DataFrame:
    """Return the non-null count and rate per group and ``column_name``, and whether the rate is within bounds."""
    group_cols = [quoted(name) for name in as_names(by)]
    count_structs = ", ".join(
        f"struct({literal(c)} AS column_name, count({c}) AS filled_rows)"
        for c in as_names(columns)
    )
    return (
        group_by_expressions(df, by)
        .agg(*exprs(f"array({count_structs}) AS counts", "count(1) AS all_rows"))
        .selectExpr(*group_cols, "all_rows", "inline(counts)")
        .selectExpr(
            *group_cols,
            "column_name",
            "filled_rows",
            "try_divide(filled_rows, all_rows) AS filled_share",
            "filled_rows > 0 AS has_any",
            f"coalesce({bounds('filled_share')}, true) AS share_ok",
        )
    )
