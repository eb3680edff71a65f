"""Helpers to select, derive, rename and clean columns in bulk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.types import StringType

from tapmart.functions.expressions import Names, as_names, quoted


def with_expressions(df: DataFrame, expressions: Names) -> DataFrame:
    """Add a column for each SQL expression that is not already a column name, aliased to its SQL text."""
    existing = {name.lower() for name in df.columns}
    derived = [
        f"{expr} AS {quoted(expr)}"
        for expr in as_names(expressions)
        if expr.lower() not in existing
    ]
    return df.selectExpr("*", *derived) if derived else df


def group_by_expressions(
    df: DataFrame, by: Names, *extra_columns: Column
) -> GroupedData:
    """Group by column names or SQL expressions (aliased to their SQL text), plus any ``extra_columns``."""
    by = as_names(by)
    return with_expressions(df, by).groupBy(*map(quoted, by), *extra_columns)


def columns_except(df: DataFrame, excluded: Names = ()) -> list[str]:
    """Return the column names in schema order, omitting ``excluded`` (case-insensitive)."""
    excluded_lower = {name.lower() for name in as_names(excluded)}
    return [name for name in df.columns if name.lower() not in excluded_lower]


def select_except(
    df: DataFrame, excluded: Names = (), prefix: str = "", suffix: str = ""
) -> DataFrame:
    """Select all columns except ``excluded``, optionally adding a prefix or suffix to their names."""
    selected = columns_except(df, excluded)
    if not selected:
        raise ValueError("Every column is excluded.")
    return df.selectExpr(
        *(f"{quoted(name)} AS {quoted(prefix + name + suffix)}" for name in selected)
    )


def empty_strings_to_null(df: DataFrame, columns: Names | None = None) -> DataFrame:
    """Replace empty strings with null in the given string columns (all by default). Values are not trimmed."""
    target_columns = set(df.columns if columns is None else as_names(columns))
    return df.selectExpr(
        *(
            (
                f"nullif({quoted(field.name)}, '') AS {quoted(field.name)}"
                if isinstance(field.dataType, StringType)
                and field.name in target_columns
                else quoted(field.name)
            )
            for field in df.schema
        )
    )
