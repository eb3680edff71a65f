"""Row-level and aggregate validation rules, and the reports built from them.

Rules are plain data containing SQL expressions, so they can be declared without a SparkSession, and multiple
rules are evaluated in a single scan. A condition that evaluates to null passes, as in SQL CHECK constraints.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tapmart.functions.expressions import (
    Constant,
    Names,
    as_names,
    exprs,
    literal,
    quoted,
)
from tapmart.operators.columns import group_by_expressions


@dataclass(frozen=True)
class Bounds:
    """Lower and upper bounds, inclusive unless ``strict``. ``None`` means unbounded."""

    low: Constant = None
    high: Constant = None
    strict: bool = False

    @classmethod
    def exactly(cls, value: Constant) -> Bounds:
        return cls(value, value)

    def __call__(self, value: str) -> str:
        """Return a SQL predicate that checks whether ``value`` is within bounds."""
        or_equal = "" if self.strict else "="
        comparisons = ((">", self.low), ("<", self.high))
        predicates = [
            f"({value}) {op}{or_equal} {literal(bound)}"
            for op, bound in comparisons
            if bound is not None
        ]
        return " AND ".join(predicates) or "true"


@dataclass(frozen=True)
class RowRule:
    """A predicate that every row must satisfy, and the value to report for violations."""

    holds: str
    observed: str = "NULL"

    @property
    def broken(self) -> str:
        return f"NOT ({self.holds})"

    def only_where(self, condition: str | None) -> RowRule:
        """Return this rule restricted to rows matching ``condition``; all other rows pass."""
        return (
            replace(self, holds=f"if({condition}, {self.holds}, true)")
            if condition
            else self
        )


@dataclass(frozen=True)
class MetricRule:
    """An aggregate expression and a callable, such as :class:`Bounds`, that builds the predicate it must satisfy."""

    metric: str
    holds: Callable[[str], str]


def broken_rows(df: DataFrame, rule: RowRule) -> DataFrame:
    """Return the rows that violate a rule, with all columns."""
    return df.filter(rule.broken)


def list_violations(
    df: DataFrame,
    rules: Mapping[str, RowRule],
    keep: Names,
    observed_as: str | None = None,
) -> DataFrame:
    """Return one row per violation, with ``check_name``, the ``keep`` columns and optionally the observed value."""
    keep_cols = [quoted(name) for name in as_names(keep)]
    result_structs = ", ".join(
        f"struct({literal(name)} AS check_name, {rule.broken} AS broken,"
        f" {rule.observed if observed_as else 'NULL'} AS observed)"
        for name, rule in rules.items()
    )
    observed_cols = (
        [f"_outcome.observed AS {quoted(observed_as)}"] if observed_as else []
    )
    return (
        df.filter(" OR ".join(rule.broken for rule in rules.values()))
        .selectExpr(*keep_cols, f"explode(array({result_structs})) AS _outcome")
        .filter("_outcome.broken")
        .selectExpr("_outcome.check_name", *keep_cols, *observed_cols)
    )


def count_violations_by_value(df: DataFrame, rules: Mapping[str, RowRule]) -> DataFrame:
    """Return the violation ``row_count`` for each ``check_name`` and distinct ``found_value``."""
    violations = list_violations(df, rules, keep=(), observed_as="found_value")
    return violations.groupBy("check_name", "found_value").agg(
        *exprs("count(1) AS row_count")
    )


def measure(
    df: DataFrame, rules: Mapping[str, MetricRule], by: Names = ()
) -> DataFrame:
    """Return one row per group and numeric ``metric``, with its ``observed`` value and ``passed`` flag."""
    metrics = exprs(
        *(f"{rule.metric} AS {quoted(name)}" for name, rule in rules.items())
    )
    return evaluate_metrics(
        group_by_expressions(df, by).agg(*metrics),
        {name: rule.holds for name, rule in rules.items()},
        by,
    )


def evaluate_metrics(
    metrics_df: DataFrame,
    conditions: Mapping[str, Callable[[str], str]],
    by: Names = (),
) -> DataFrame:
    """Build the same report as :func:`measure` from precomputed metric columns in ``metrics_df``."""
    result_structs = ", ".join(
        f"struct({literal(name)} AS metric, double({quoted(name)}) AS observed,"
        f" coalesce({build_predicate(quoted(name))}, true) AS passed)"
        for name, build_predicate in conditions.items()
    )
    return metrics_df.selectExpr(
        *map(quoted, as_names(by)), f"inline(array({result_structs}))"
    )
