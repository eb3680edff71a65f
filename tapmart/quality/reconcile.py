"""Reconcile two tables by rows, value counts or aggregates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DecimalType, FractionalType, StructField

from tapmart.functions.expressions import Names, as_names, exprs, literal, quoted
from tapmart.functions.numeric import round_half_away
from tapmart.operators.columns import columns_except

Sides = tuple[str, str]
DEFAULT_SIDES = ("a", "b")


def row_differences(
    a: DataFrame,
    b: DataFrame,
    columns: Names = (),
    exclude: Names = (),
    precision: int | None = None,
) -> DataFrame:
    """Return distinct rows present in only one table, with ``which_diff`` set to ``a_minus_b`` or ``b_minus_a``.

    The comparison is null-safe, and ``precision`` first rounds fractional columns to that many decimal places.
    Both directions are computed in one shuffle, whereas two ``EXCEPT`` queries would need four.
    """
    if columns and exclude:
        raise ValueError("Give either columns or exclude, not both.")
    if not columns and (
        extra_cols := columns_except(b, [*a.columns, *as_names(exclude)])
    ):
        raise ValueError(
            f"Only the second table has {', '.join(extra_cols)}; choose columns or exclude them."
        )
    compare_cols = [
        quoted(name) for name in as_names(columns) or columns_except(a, exclude)
    ]

    def round_and_tag(df: DataFrame, is_a: bool) -> DataFrame:
        fields = df.select(*compare_cols).schema
        return df.select(
            *(_round_column(field, precision) for field in fields),
            lit(is_a).alias("_is_a"),
        )

    return (
        round_and_tag(a, True)
        .union(round_and_tag(b, False))
        .groupBy(*compare_cols)
        .agg(*exprs("max(_is_a) AS _in_a", "NOT min(_is_a) AS _in_b"))
        .filter("_in_a <> _in_b")
        .selectExpr("if(_in_a, 'a_minus_b', 'b_minus_a') AS which_diff", *compare_cols)
    )


def _round_column(field: StructField, precision: int | None) -> Column:
    value = col(quoted(field.name))
    if precision is None or not isinstance(field.dataType, FractionalType):
        return value
    round_fn = F.round if isinstance(field.dataType, DecimalType) else round_half_away
    return round_fn(value, precision).alias(field.name)


def value_count_differences(
    a: DataFrame,
    b: DataFrame,
    column: str,
    other_column: str | None = None,
    sides: Sides = DEFAULT_SIDES,
) -> DataFrame:
    """Return one row per ``side`` and ``value`` where ``num_rows`` differs between the two tables."""
    combined = a.selectExpr(f"{column} AS value", "true AS is_a").union(
        b.selectExpr(other_column or column, "false")
    )
    name_a, name_b = map(literal, sides)
    return (
        combined.groupBy("value")
        .agg(*exprs("count_if(is_a) AS in_a", "count_if(NOT is_a) AS in_b"))
        .filter("in_a <> in_b")
        .selectExpr(
            "value", f"stack(2, {name_a}, in_a, {name_b}, in_b) AS (side, num_rows)"
        )
        .filter("num_rows > 0")
        .select("side", "value", "num_rows")
    )


def align_aggregates(
    a: DataFrame,
    b: DataFrame,
    measures: Mapping[str, str],
    by: Names = (),
    other_measures: Mapping[str, str] | None = None,
    other_by: Names = (),
    sides: Sides = DEFAULT_SIDES,
) -> DataFrame:
    """Return both tables' named aggregates per group as ``<side>_<name>``, null where a table lacks the group.

    ``side`` is ``both`` or the name of the only table that has the group. Null join keys never match.
    The ``other_`` arguments override the measures and grouping keys for ``b``.
    """
    join_keys = as_names(by)

    def aggregate_side(
        df: DataFrame, side: str, side_keys: list[str], side_measures: Mapping[str, str]
    ) -> DataFrame:
        group_cols = exprs(
            *(
                f"{sql} AS {quoted(key)}"
                for sql, key in zip(side_keys, join_keys, strict=True)
            )
        )
        agg_exprs = (
            f"{sql} AS {quoted(f'{side}_{name}')}"
            for name, sql in side_measures.items()
        )
        return df.groupBy(*group_cols).agg(
            *exprs(*agg_exprs, f"true AS {quoted(f'_in_{side}')}")
        )

    left = aggregate_side(a, sides[0], join_keys, measures)
    right = aggregate_side(
        b, sides[1], as_names(other_by) or join_keys, other_measures or measures
    )
    if join_keys:
        aligned = left.join(right, join_keys, "full")
    else:
        combined = left.unionByName(right, allowMissingColumns=True)
        aligned = combined.selectExpr(
            *(f"max({quoted(name)}) AS {quoted(name)}" for name in combined.columns)
        )
    in_a, in_b = (quoted(f"_in_{side}") for side in sides)
    name_a, name_b = map(literal, sides)
    return aligned.selectExpr(
        *map(quoted, join_keys),
        f"CASE WHEN {in_a} AND {in_b} THEN 'both' WHEN {in_a} THEN {name_a} ELSE {name_b} END AS side",
        *(quoted(f"{side}_{name}") for name in measures for side in sides),
    )


def aggregate_differences(
    a: DataFrame,
    b: DataFrame,
    aggregate: str,
    by: Names = (),
    other_aggregate: str | None = None,
    other_by: Names = (),
    tolerance: float | None = None,
    relative_tolerance: float | None = None,
    name: str = "value",
    sides: Sides = DEFAULT_SIDES,
) -> DataFrame:
    """Return groups whose ``difference`` exceeds a tolerance, flagged ``over_absolute`` or ``over_relative``.

    ``relative_tolerance`` is a fraction of ``a``'s value and applies only where that value is positive.
    Null aggregates are treated as 0. If neither tolerance is set, any difference is reported.
    """
    if tolerance is None and relative_tolerance is None:
        tolerance = 0
    aligned = align_aggregates(
        a,
        b,
        {name: aggregate},
        by,
        {name: other_aggregate or aggregate},
        other_by,
        sides,
    )
    left, right = (quoted(f"{side}_{name}") for side in sides)
    return aligned.selectExpr(
        "*",
        f"abs(coalesce({left}, 0) - coalesce({right}, 0)) AS difference",
        f"coalesce(difference > {literal(tolerance)}, false) AS over_absolute",
        f"coalesce(try_divide(difference, {left}) > {literal(relative_tolerance)}, false) AS over_relative",
    ).filter("over_absolute OR over_relative")


def compare_counts(
    a: DataFrame,
    b: DataFrame,
    by: Names = (),
    distinct: Mapping[str, str] | None = None,
    factor: float = 1,
    other_by: Names = (),
    sides: Sides = DEFAULT_SIDES,
) -> DataFrame:
    """Compare row counts and named ``distinct`` counts per group, with a ``<name>_equal`` flag for each.

    The flags treat a missing side as 0 and multiply ``b``'s row count by ``factor``. ``row_gap`` is the absolute
    row count difference. ``<b>_excess`` checks that ``b`` has fewer rows: it is the number of extra rows in ``b``,
    or 1 if the counts are equal. Both are 0 for a group present in only one table.
    """
    measures = {"rows": "count(1)"} | {
        name: f"count(DISTINCT {sql})" for name, sql in (distinct or {}).items()
    }
    columns = {name: [quoted(f"{side}_{name}") for side in sides] for name in measures}
    factors = {"rows": factor}
    rows_a, rows_b = columns["rows"]
    return align_aggregates(
        a, b, measures, by, other_by=other_by, sides=sides
    ).selectExpr(
        "* EXCEPT (side)",
        *(
            f"coalesce({left}, 0) = coalesce({right}, 0) * {factors.get(name, 1)} AS {quoted(f'{name}_equal')}"
            for name, (left, right) in columns.items()
        ),
        f"coalesce(abs({rows_a} - {rows_b}), 0) AS row_gap",
        f"if({rows_b} >= {rows_a}, greatest({rows_b} - {rows_a}, 1), 0) AS {quoted(f'{sides[1]}_excess')}",
    )
