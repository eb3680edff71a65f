"""Uniqueness, referential integrity and value set checks.

Comparisons use a union and aggregation instead of a join, so partial aggregation reduces each skewed key to
one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapmart.functions.expressions import Constant, Names, as_names, exprs, literal
from tapmart.operators.ranking import rank_distinct_values
from tapmart.quality.values import in_set, null_filter_sql


def duplicate_keys(
    rows: DataFrame, columns: Names, skip: str = "all_null"
) -> DataFrame:
    """Return duplicate keys with their ``n_records`` count. Nulls compare equal in keys that are not skipped."""
    columns = as_names(columns)
    counts = (
        rows.filter(null_filter_sql(columns, skip))
        .groupBy(*exprs(*columns))
        .agg(*exprs("count(1) AS n_records"))
    )
    return counts.filter("n_records > 1")


def set_differences(
    rows: DataFrame, column: str, expected: Sequence[Constant] | DataFrame
) -> DataFrame:
    """Return each mismatched ``set_value``, with ``problem`` set to ``unexpected`` or ``missing``.

    ``expected`` is a list or a single-column DataFrame. An observed null is always unexpected.
    """
    if not isinstance(expected, DataFrame):
        expected = rows.sparkSession.sql(
            f"SELECT explode(array({', '.join(map(literal, expected))}))"
        )
    observed_df = rows.selectExpr(f"{column} AS set_value", "true AS is_observed")
    expected_df = (
        expected.toDF("set_value")
        .filter("set_value IS NOT NULL")
        .selectExpr("*", "false AS is_observed")
    )
    return (
        observed_df.union(expected_df)
        .groupBy("set_value")
        .agg(*exprs("max(is_observed) AS seen", "NOT min(is_observed) AS wanted"))
        .filter("seen <> wanted")
        .selectExpr("set_value", "if(seen, 'unexpected', 'missing') AS problem")
    )


def orphan_keys(
    rows: DataFrame, parents: DataFrame, column: str, parent_column: str | None = None
) -> DataFrame:
    """Return each non-null foreign key absent from ``parents`` as ``missing_key``, with its ``row_count``."""
    child_keys = rows.selectExpr(f"{column} AS missing_key", "false AS is_parent")
    return (
        child_keys.union(parents.selectExpr(parent_column or column, "true"))
        .filter("missing_key IS NOT NULL")
        .groupBy("missing_key")
        .agg(*exprs("count(1) AS row_count", "max(is_parent) AS has_parent"))
        .filter("NOT has_parent")
        .drop("has_parent")
    )


def value_at_rank(
    rows: DataFrame, column: str, values: Sequence[Constant], rank: int = 1
) -> DataFrame:
    """Return the value at the given frequency rank, if any. ``passed`` is true if it is null or in ``values``."""
    ranked_df = rank_distinct_values(
        rows.selectExpr(f"{column} AS found_value"), "found_value", max_records=rank
    )
    return ranked_df.filter(f"position = {rank}").selectExpr(
        "int(position) AS value_rank",
        "found_value",
        "measure AS row_count",
        f"{in_set('found_value', values, null_passes=True).holds} AS passed",
    )
