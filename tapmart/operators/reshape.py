"""Pivot and unpivot operators."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapmart.functions.expressions import (
    Constant,
    Names,
    as_names,
    exprs,
    literal,
    quoted,
)
from tapmart.operators.columns import columns_except, group_by_expressions


@dataclass(frozen=True)
class PivotSpec:
    """A set of pivot columns, one per value, each applying ``aggregate`` to ``then`` for matching rows.

    ``column``, ``then`` and ``otherwise`` are SQL expressions. Unlike Spark's built-in pivot, any ``comparison``
    operator is supported (``>=``, ``LIKE``), so a row can match several columns. ``plain_names`` sanitizes the
    column names to lowercase letters, digits and underscores.
    """

    column: str
    values: Sequence[Constant]
    aggregate: str = "sum"
    comparison: str = "="
    then: str = "1"
    otherwise: str = "0"
    distinct: bool = False
    prefix: str = ""
    suffix: str = ""
    plain_names: bool = False

    def cell(self, value: Constant) -> str:
        name = f"{self.prefix}{value}{self.suffix}"
        value_expr = f"if(({self.column}) {self.comparison} {literal(value)}, {self.then}, {self.otherwise})"
        agg_expr = (
            f"{self.aggregate}({'DISTINCT ' if self.distinct else ''}{value_expr})"
        )
        return f"{agg_expr} AS {quoted(_sanitize_column_name(name) if self.plain_names else name)}"


def _sanitize_column_name(name: str) -> str:
    words = [
        re.sub(r"\W", "", word, flags=re.ASCII)
        for word in re.split(r"[ -]+", name.lower())
    ]
    sanitized = "_".join(words)
    return f"_{sanitized}" if name[:1].isdigit() else sanitized


def pivot(df: DataFrame, by: Names, *specs: PivotSpec) -> DataFrame:
    """Return one row per group with the pivot columns of every spec, computed in a single aggregation."""
    agg_exprs = (spec.cell(value) for spec in specs for value in spec.values)
    return group_by_expressions(df, by).agg(*exprs(*agg_exprs))


def unpivot(
    df: DataFrame,
    keep: Names,
    remove: Names = (),
    cast_to: str = "string",
    field_name: str = "field_name",
    value_name: str = "value",
) -> DataFrame:
    """Unpivot all columns except the ``keep`` identifiers and those in ``remove``, preserving null values."""
    id_columns = [quoted(name) for name in as_names(keep)]
    value_columns = [
        quoted(name)
        for name in columns_except(df, [*as_names(keep), *as_names(remove)])
    ]
    cast_df = df.selectExpr(
        *id_columns, *(f"CAST({name} AS {cast_to}) AS {name}" for name in value_columns)
    )
    return cast_df.unpivot(id_columns, value_columns, field_name, value_name)
