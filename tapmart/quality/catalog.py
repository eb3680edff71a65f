"""Registry of the check types a suite can declare and how each counts failures."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tapmart.functions.expressions import Constant, Names, as_names
from tapmart.quality import (
    anomalies,
    keys,
    layout,
    metrics,
    reconcile,
    sequences,
    text,
    values,
)
from tapmart.quality.freshness import freshness
from tapmart.quality.rules import Bounds, MetricRule, RowRule


@dataclass(frozen=True)
class ValueRule:
    """A row rule that counts one failure per distinct invalid value rather than per row."""

    rule: RowRule


@dataclass(frozen=True)
class GroupRule:
    """A metric rule that counts one failure per violating group."""

    rule: MetricRule
    by: tuple[str, ...]


@dataclass(frozen=True)
class QueryRule:
    """A query over one or two tables, with a ``failing`` row predicate and a ``failures`` count expression.

    With ``shares_filter``, the other table inherits the checked table's row filter unless it has its own.
    """

    find: Callable[..., DataFrame]
    failing: str
    failures: str
    tables: int
    shares_filter: bool


Rule = RowRule | ValueRule | GroupRule | QueryRule
RuleFactory = Callable[..., Rule]


def _value_rule_factory(factory: Callable[..., RowRule]) -> RuleFactory:
    return lambda **options: ValueRule(factory(**options))


def _group_rule_factory(factory: Callable[..., MetricRule]) -> RuleFactory:
    return lambda by=(), **options: GroupRule(factory(**options), tuple(as_names(by)))


def _with_bounds_options(factory: RuleFactory) -> RuleFactory:
    """Wrap a factory that takes ``bounds`` to accept ``low``, ``high`` and ``strict``, or ``equals``."""

    def build_rule(
        low: Constant = None,
        high: Constant = None,
        strict: bool = False,
        equals: Constant = None,
        **options,
    ) -> Rule:
        if (equals is None) == (low is None and high is None):
            raise ValueError("Give low, high or both, or else equals.")
        return factory(
            bounds=(
                Bounds(low, high, strict) if equals is None else Bounds.exactly(equals)
            ),
            **options,
        )

    return build_rule


def _query_rule_factory(
    query: Callable[..., DataFrame],
    failure_condition: str = "true",
    failures: str = "count(1)",
    tables: int = 1,
    shares_filter: bool = False,
) -> RuleFactory:
    def build_rule(**options) -> QueryRule:
        # Bind now so that misspelled or missing options fail when the suite is loaded, not when it runs.
        inspect.signature(query).bind(*[None] * tables, **options)
        return QueryRule(
            partial(query, **options),
            failure_condition,
            failures,
            tables,
            shares_filter,
        )

    return build_rule


def _schema_rule_factory(factory: Callable[..., layout.SchemaRule]) -> RuleFactory:
    return lambda **options: _query_rule_factory(layout.broken_layout)(
        rule=factory(**options)
    )


def _expression_rule(holds: str, column: str = "NULL") -> RowRule:
    return RowRule(holds, column)


def _column_expression_rule(column: str, must_be: str) -> RowRule:
    return RowRule(f"({column}) {must_be}", column)


def _group_expression_rule(holds: str) -> MetricRule:
    return MetricRule(holds, Bounds.exactly(True))


def _aggregate_rule(aggregate: str, bounds: Bounds) -> MetricRule:
    return MetricRule(aggregate, bounds)


def _check_quantile(
    rows: DataFrame, column: str, fraction: float, bounds: Bounds, by: Names = ()
) -> DataFrame:
    return metrics.check_quantiles(rows, column, {"quantile": (fraction, bounds)}, by)


def _duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    return keys.duplicate_keys(rows, column)


def _mixed_case_values(rows: DataFrame, column: str) -> DataFrame:
    return text.inconsistent_casing(rows, column)


def _set_differences(
    rows: DataFrame, column: str, values: Sequence[Constant]
) -> DataFrame:
    return keys.set_differences(rows, column, values)


def _distinct_count_diff(
    a: DataFrame, b: DataFrame, column: str, other_column: str | None = None
) -> DataFrame:
    count_sql, other_count_sql = (
        f"count(DISTINCT {name})" for name in (column, other_column or column)
    )
    return reconcile.aggregate_differences(
        a, b, count_sql, other_aggregate=other_count_sql
    )


def _row_count_diff(a: DataFrame, b: DataFrame, by: Names = ()) -> DataFrame:
    return reconcile.compare_counts(b, a, by, sides=("b", "a"))


def _column_count_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    return layout.broken_layout(a, layout.column_count_matches(b))


_OCCURRENCE_COUNT_SQL = "sum(occurrences)"
# A changed row appears once on each side of the diff, so added or removed rows are weighted to count twice too.
_DIFF_ROW_COUNT_SQL = "count(1) + abs(sum(if(which_diff = 'a_minus_b', 1, -1)))"

CHECK_KINDS: dict[str, RuleFactory] = {
    # Row value checks: one failure per row.
    "not_null": values.not_null,
    "is_null": values.is_null,
    "range": values.in_range,
    "in_set": values.in_set,
    "not_in_set": values.not_in_set,
    "greater_than": values.greater_than,
    "columns_equal": values.columns_equal,
    "pair_in_set": values.pair_in_set,
    "distinct_within_row": values.distinct_within_row,
    "custom": _expression_rule,
    "condition": _column_expression_rule,
    # String checks: one failure per row.
    "not_blank": text.not_blank,
    "length_range": text.length_in_range,
    "length": text.length_equals,
    "like": text.like,
    "not_like": text.not_like,
    "regex": text.regex,
    "not_regex": text.not_regex,
    # Key and value set checks: one failure per distinct value, or per child row for relationships.
    "accepted_values": _value_rule_factory(partial(values.in_set, null_passes=True)),
    "forbidden_values": _value_rule_factory(values.not_in_set),
    "unique": _query_rule_factory(_duplicate_values),
    "unique_combination": _query_rule_factory(keys.duplicate_keys),
    "consistent_casing": _query_rule_factory(_mixed_case_values),
    "casing_summary": _query_rule_factory(text.casing_summary),
    "values_within_set": _query_rule_factory(
        _set_differences, "problem = 'unexpected'"
    ),
    "values_cover_set": _query_rule_factory(_set_differences, "problem = 'missing'"),
    "values_equal_set": _query_rule_factory(_set_differences),
    "value_at_rank": _query_rule_factory(keys.value_at_rank, "NOT passed"),
    "relationship": _query_rule_factory(
        keys.orphan_keys, failures="sum(row_count)", tables=2
    ),
    # Aggregate checks: one failure per group.
    **{
        name: _with_bounds_options(
            _group_rule_factory(partial(metrics.statistic, name))
        )
        for name in metrics.STATISTICS
    },
    "median": _with_bounds_options(
        _query_rule_factory(partial(_check_quantile, fraction=0.5), "NOT passed")
    ),
    "quantile": _with_bounds_options(
        _query_rule_factory(_check_quantile, "NOT passed")
    ),
    "row_count": _with_bounds_options(_group_rule_factory(metrics.row_count)),
    "at_least_one": _group_rule_factory(metrics.at_least_one),
    "not_constant": _group_rule_factory(metrics.not_constant),
    "totals_add_up": _group_rule_factory(metrics.totals_add_up),
    "aggregate": _with_bounds_options(_group_rule_factory(_aggregate_rule)),
    "custom_group": _group_rule_factory(_group_expression_rule),
    # Cross-table reconciliation checks.
    "same_rows": _query_rule_factory(
        reconcile.row_differences, failures=_DIFF_ROW_COUNT_SQL, tables=2
    ),
    "same_value_counts": _query_rule_factory(
        reconcile.value_count_differences, tables=2
    ),
    "same_aggregate": _query_rule_factory(
        reconcile.aggregate_differences, tables=2, shares_filter=True
    ),
    "same_row_count": _query_rule_factory(
        reconcile.compare_counts, "NOT rows_equal", tables=2, shares_filter=True
    ),
    "same_distinct_count": _query_rule_factory(
        _distinct_count_diff, tables=2, shares_filter=True
    ),
    "row_count_gap": _query_rule_factory(
        reconcile.compare_counts, "row_gap > 0", "sum(row_gap)", tables=2
    ),
    "fewer_rows": _query_rule_factory(
        _row_count_diff, "a_excess > 0", "sum(a_excess)", tables=2
    ),
    "same_column_count": _query_rule_factory(_column_count_diff, tables=2),
    # Sequence and time series checks.
    "increasing": _query_rule_factory(
        sequences.order_breaks, failures=_OCCURRENCE_COUNT_SQL
    ),
    "decreasing": _query_rule_factory(
        partial(sequences.order_breaks, rising=False), failures=_OCCURRENCE_COUNT_SQL
    ),
    "sequential": _query_rule_factory(
        sequences.sequence_gaps, failures=_OCCURRENCE_COUNT_SQL
    ),
    "exclusive_ranges": _query_rule_factory(
        sequences.range_conflicts, failures=_OCCURRENCE_COUNT_SQL
    ),
    "no_missing_periods": _query_rule_factory(sequences.missing_periods),
    "within_sigmas": _query_rule_factory(anomalies.group_outliers),
    "within_moving_sigmas": _query_rule_factory(anomalies.trend_outliers),
    "fresh": _query_rule_factory(freshness, "stale"),
    # Schema checks: at most one failure.
    "column_exists": _schema_rule_factory(layout.column_exists),
    "has_columns": _schema_rule_factory(layout.has_columns),
    "lacks_columns": _schema_rule_factory(layout.lacks_columns),
    "columns_match": _schema_rule_factory(layout.columns_match),
    "column_count": _schema_rule_factory(layout.column_count),
    "column_type": _schema_rule_factory(layout.column_type),
}
