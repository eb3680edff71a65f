"""Deduplication, top-N and ranking operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, expr
from pyspark.sql.types import IntegralType

from tapmart.functions.expressions import (
    ColumnOrName,
    Constant,
    Names,
    as_names,
    exprs,
    literal,
    quoted,
)
from tapmart.operators.columns import group_by_expressions
from tapmart.operators.ordered import with_row_number, with_running_total
from tapmart.sources.tables import Table


def deduplicate(
    rows: DataFrame, by: Names, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the entire first row for each key, ordered by ``order_by``. Null keys form one group.

    Spark also applies the row number filter before the shuffle, so each input task emits at most one
    row per key, regardless of the number of duplicates.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, as_names(by))).orderBy(*order_by)
    )
    return rows.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_n_rows(rows: DataFrame, order_by: Sequence[Column], count: int) -> DataFrame:
    """Return the top ``count`` rows with a 1-based ``position``. The limit is applied before the window."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(count).select(position.alias("position"), "*")


def rank_distinct_values(
    rows: DataFrame | Table,
    column: str,
    measure: str = "count(1)",
    descending: bool = True,
    max_records: int | None = None,
    default: Sequence[Constant] = (),
    details: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rank a column's distinct values by ``measure``, an aggregate of any orderable type.

    The rank is returned as ``position``. Null measures sort last, and ties are broken by ascending value, nulls last.
    ``default`` lists the values to return if the input is empty or the table does not exist yet. ``details`` maps
    output column names to additional aggregates.
    """
    details = {quoted(name): aggregate for name, aggregate in (details or {}).items()}
    if isinstance(rows, Table):
        rows = rows.spark.range(0) if default and not rows.exists() else rows.read()
    if default and rows.isEmpty():
        defaults_expr = f"posexplode(array({', '.join(map(literal, default))}))"
        return rows.sparkSession.sql(
            f"SELECT pos + 1L AS position, col AS {quoted(column)}, 0L AS measure FROM {defaults_expr}"
        ).selectExpr("*", *(f"NULL AS {name}" for name in details))
    aggregates = (
        f"{aggregate} AS {name}"
        for name, aggregate in {"measure": measure, **details}.items()
    )
    agg_df = group_by_expressions(rows, column).agg(*exprs(*aggregates))
    if max_records is not None:
        direction = desc_nulls_last if descending else asc_nulls_last
        ranked_df = top_n_rows(
            agg_df, [direction("measure"), asc_nulls_last(quoted(column))], max_records
        )
    elif not descending:
        ranked_df = with_row_number(agg_df, ["measure", column])
    elif isinstance(agg_df.schema["measure"].dataType, IntegralType):
        ranked_df = with_row_number(
            agg_df.selectExpr("*", "~measure AS _reversed"), ["_reversed", column]
        )
    else:
        # Other types have no exact negation, so sort in reverse order and number the rows from the end.
        sort_keys_df = with_row_number(agg_df, column).selectExpr(
            "*", "measure IS NOT NULL AS _known", "-position AS _tie"
        )
        cumulative_df = with_running_total(
            sort_keys_df, (), ["_known", "measure", "_tie"], "1L"
        )
        ranked_df = cumulative_df.withColumn(
            "position", expr("weight_total - weight_before")
        )
    return ranked_df.selectExpr(
        "bigint(position) AS position", quoted(column), "measure", *details
    )


def percentile_ranks(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Return, for each distinct value of ``column``, the percentage of other rows with a strictly lower value."""
    counts_df = group_by_expressions(rows, column).agg(*exprs("count(1) AS _rows"))
    return with_running_total(counts_df, (), column, "_rows").selectExpr(
        quoted(column),
        f"coalesce(try_divide(100D * weight_before, weight_total - 1), 0) AS {quoted(name)}",
    )
