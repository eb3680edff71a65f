"""Checks that compare adjacent rows and detect gaps in time series.

The adjacent-row checks support groups of any size, including a whole table. If available, pass ``key``, the
columns that uniquely identify a row within its group: it breaks ties and is included in the output. Without it,
rows are deduplicated first, and ``occurrences`` is the number of violations each output row represents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, try_add

from tapmart.functions.expressions import Constant, Names, as_names, literal, quoted
from tapmart.functions.timestamps import TimeLike, add_periods, period_number, wall_time
from tapmart.operators.columns import group_by_expressions, with_expressions
from tapmart.operators.ordered import with_next, with_previous
from tapmart.operators.spines import dense_numbered_series, dense_series
from tapmart.runtime import materialize

# How a range's upper bound must compare with the next range's lower bound.
_GAP_COMPARISONS = {"allowed": "<=", "not_allowed": "=", "required": "<"}


def order_breaks(
    rows: DataFrame,
    column: str,
    order_by: Names = (),
    by: Names = (),
    key: Names = (),
    rising: bool = True,
    strict: bool = True,
    step: Constant = None,
) -> DataFrame:
    """Return rows whose value does not increase (or decrease) from the ``previous`` row, by ``step`` if given.

    Rows are sorted by ``order_by``, which defaults to the value itself. Pairs with a null value pass.
    """
    current = quoted(column)
    previous = f"previous.{quoted(column)}"
    higher, lower = (current, previous) if rising else (previous, current)
    predicate = f"{higher} {'>' if strict else '>='} {lower}"
    if step is not None:
        predicate += f" AND try_add({lower}, {literal(step)}) <=> {higher}"
    pairs_df = _with_adjacent_values(
        rows, "previous", by, as_names(order_by) or [column], [column], key
    )
    return pairs_df.filter(
        f"{current} IS NOT NULL AND {previous} IS NOT NULL AND NOT ({predicate})"
    )


def sequence_gaps(
    rows: DataFrame,
    column: str,
    interval: int = 1,
    unit: str | None = None,
    by: Names = (),
    key: Names = (),
) -> DataFrame:
    """Return values that are not ``interval`` after the ``previous`` value in sort order, including duplicates.

    Pass ``unit`` for dates and timestamps.
    """
    current = col(quoted(column))
    previous = col("previous")[column]
    expected = (
        add_periods(previous, unit, interval)
        if unit
        else try_add(previous, lit(interval))
    )
    non_null_df = with_expressions(rows, column).filter(current.isNotNull())
    pairs_df = _with_adjacent_values(
        non_null_df, "previous", by, [column], [column], key
    )
    return pairs_df.filter(previous.isNotNull() & ~current.eqNullSafe(expected))


def range_conflicts(
    rows: DataFrame,
    lower: str,
    upper: str,
    by: Names = (),
    key: Names = (),
    gaps: str = "allowed",
    zero_length_allowed: bool = False,
) -> DataFrame:
    """Return ranges flagged as ``bad_range`` (null, empty or inverted) or ``conflicts_with_next``.

    Ranges are sorted by their bounds. ``gaps`` sets whether gaps between consecutive ranges are ``allowed``,
    ``not_allowed`` or ``required``. Overlaps always fail.
    """
    if gaps not in _GAP_COMPARISONS:
        raise ValueError(
            f"gaps must be one of {', '.join(_GAP_COMPARISONS)}, not {gaps!r}."
        )
    start, end = quoted(lower), quoted(upper)
    is_valid = f"{start} {'<=' if zero_length_allowed else '<'} {end}"
    gap_predicate = f"{end} {_GAP_COMPARISONS[gaps]} next.{start}"
    return (
        _with_adjacent_values(rows, "next", by, [lower, upper], [lower], key)
        .selectExpr(
            "* EXCEPT (next)",
            f"next.{start} AS next_lower",
            f"NOT coalesce({is_valid}, false) AS bad_range",
            f"next.{start} IS NOT NULL AND NOT coalesce({gap_predicate}, false) AS conflicts_with_next",
        )
        .filter("bad_range OR conflicts_with_next")
    )


def _with_adjacent_values(
    rows: DataFrame,
    direction: str,
    by: Names,
    order_by: list[str],
    value_cols: list[str],
    key: Names,
) -> DataFrame:
    shift = with_previous if direction == "previous" else with_next
    order = [*order_by, *as_names(key)]
    carry = as_names([*value_cols, *as_names(key)])
    names = as_names([*as_names(by), *order, *value_cols])
    columns = [quoted(name) for name in names]
    if key:
        projected_df = with_expressions(rows, names).select(*columns)
        return shift(projected_df, by, order, carry).selectExpr(
            "*", "1L AS occurrences"
        )
    deduped_df = shift(
        materialize(group_by_expressions(rows, names).agg(count("*").alias("_copies"))),
        by,
        order,
        carry,
    )
    # Compare one copy of each row with the adjacent distinct row, and the remaining duplicates with the row itself.
    self_struct = f"struct({', '.join(map(quoted, carry))})"
    stack_sql = f"stack(2, {direction}, 1L, {self_struct}, _copies - 1) AS ({direction}, occurrences)"
    return deduped_df.selectExpr(*columns, stack_sql).filter("occurrences > 0")


def missing_periods(
    rows: DataFrame,
    column: str,
    unit: str = "day",
    every: int = 1,
    start: TimeLike | None = None,
    end: TimeLike | None = None,
    report_where: str = "true",
) -> DataFrame:
    """Return the ``period_start`` of each period of ``every`` units in ``[start, end)`` that has no rows.

    The bounds default to the earliest and latest date in the data. ``report_where`` is a predicate on
    ``period_start`` that selects which gaps to report, such as those within service hours.
    """
    measures = {"row_count": "count(1)"}
    if start is not None and end is not None:
        series_df = dense_series(rows, column, unit, start, end, measures, every=every)
    else:
        bounds = (
            (
                expr(f"date({agg_func}({column}))")
                if explicit_bound is None
                else wall_time(explicit_bound)
            )
            for agg_func, explicit_bound in (("min", start), ("max", end))
        )
        first, stop = rows.select(
            *(period_number(bound, unit) for bound in bounds)
        ).first()
        periods = range(0) if None in (first, stop) else range(first, stop, every)
        series_df = dense_numbered_series(rows, column, unit, periods, measures)
    return series_df.filter("row_count = 0").select("period_start").filter(report_where)
