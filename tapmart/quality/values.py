"""Row rules for nulls, ranges, value sets and column pairs. A ``column`` may be any SQL expression."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from tapmart.functions.expressions import Constant, Names, as_names, literal
from tapmart.quality.rules import Bounds, RowRule


def not_null(column: str) -> RowRule:
    """Require a non-null value. Empty strings pass."""
    return RowRule(f"({column}) IS NOT NULL")


def is_null(column: str) -> RowRule:
    """Require the value to be null."""
    return RowRule(f"({column}) IS NULL")


def in_range(
    column: str, low: Constant = None, high: Constant = None, strict: bool = False
) -> RowRule:
    """Require the value to be within bounds, which are inclusive unless ``strict`` is set."""
    return RowRule(Bounds(low, high, strict)(column), column)


def in_set(
    column: str, values: Sequence[Constant], null_passes: bool = False
) -> RowRule:
    """Require the value to be in ``values``. Unlike in the other rules, null fails unless ``null_passes`` is set."""
    return RowRule(
        f"if(({column}) IS NULL, {null_passes}, {_in_list_sql(column, values)})", column
    )


def not_in_set(column: str, values: Sequence[Constant]) -> RowRule:
    """Require the value not to be in ``values``."""
    return RowRule(f"NOT {_in_list_sql(column, values)}", column)


def _in_list_sql(column: str, values: Sequence[Constant]) -> str:
    values_sql = ", ".join(literal(value) for value in values if value is not None)
    return f"({column}) IN ({values_sql})" if values_sql else "false"


def greater_than(column: str, other_column: str, or_equal: bool = False) -> RowRule:
    """Require ``column`` to be greater than ``other_column``, allowing equality if ``or_equal`` is set."""
    return RowRule(f"({column}) {'>=' if or_equal else '>'} ({other_column})", column)


def columns_equal(column: str, other_column: str) -> RowRule:
    """Require the two columns to be equal."""
    return RowRule(f"({column}) = ({other_column})", column)


def pair_in_set(
    column: str, other_column: str, pairs: Sequence[Sequence[Constant]]
) -> RowRule:
    """Require the two values to form one of the allowed pairs. A null value matches anything."""
    predicates = (
        f"({column}) = {literal(a)} AND ({other_column}) = {literal(b)}"
        for a, b in pairs
    )
    return RowRule(" OR ".join(predicates) or "false")


def distinct_within_row(columns: Names, skip: str = "all_null") -> RowRule:
    """Require distinct, non-null values across the columns, except in rows excluded by ``skip``."""
    columns = as_names(columns)
    inequalities = (f"({a}) <> ({b})" for a, b in combinations(columns, 2))
    predicate = " AND ".join([null_filter_sql(columns, "any_null"), *inequalities])
    return RowRule(predicate).only_where(null_filter_sql(columns, skip))


def null_filter_sql(columns: Sequence[str], skip: str) -> str:
    """Build a SQL predicate that excludes rows according to ``skip``: ``all_null``, ``any_null`` or ``nothing``."""
    not_null_exprs = [f"({column}) IS NOT NULL" for column in columns]
    conditions = {
        "all_null": " OR ".join(not_null_exprs),
        "any_null": " AND ".join(not_null_exprs),
        "nothing": "true",
    }
    if skip not in conditions:
        raise ValueError(f"skip must be one of {', '.join(conditions)}, not {skip!r}.")
    return conditions[skip]
