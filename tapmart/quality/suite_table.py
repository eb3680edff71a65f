"""Run a suite defined in a manually maintained table, with one row per check.

A suite file is rejected entirely if any definition is invalid. A suite table is shared by many authors, so a row
that cannot run is instead reported as ``invalid`` with the reason, and the remaining rows run as usual.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from tapmart.functions.expressions import literal, quoted
from tapmart.operators.union import union_all
from tapmart.quality.suite import (
    SEVERITIES,
    Check,
    run_suite,
    referenced_tables,
    find_violations,
)

# Definitions are collected to the driver to build a single query plan. Larger tables are rejected, not truncated.
MOST_CHECKS = 10_000

# Required fields per check type, in addition to the expression. At least one column in each tuple must be non-null.
_REQUIRED_FIELDS = {
    "not_null": [],
    "is_true": [],
    "range": [("min_value", "max_value")],
    "regex": [("pattern",)],
    "relationship": [("other_table",), ("other_column",)],
    "accepted_values": [("value_set",)],
    "unique": [],
    "aggregate_range": [("min_value", "max_value")],
    "aggregate_equal": [("other_table",)],
}
_REPORT_COLUMNS = (
    "check_name",
    "table_name",
    "check_type",
    "severity",
    "failures",
    "status",
    "problem",
)


def run_suite_table(
    suite_df: DataFrame, open_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one result row per check in ``suite_df``, whose schema is :data:`tapmart.sources.schemas.SUITE_CHECKS`.

    ``status`` is ``pass``, the check's ``severity`` (``error`` by default) or ``invalid``. An invalid check has null
    ``failures`` and a ``problem``: an unknown type, severity, table or column, a missing parameter, or SQL or a
    pattern that Spark rejects. Validation does not scan the data. A data-dependent error, such as a failed
    cast, aborts the run. ``open_table`` must raise ``FileNotFoundError`` or ``KeyError`` for a missing table.

    ``failures`` counts distinct values for ``accepted_values``, duplicate keys for ``unique``, groups for aggregate
    types and rows otherwise. A null expression fails only ``not_null``, and nulls in ``group_by`` columns are grouped
    together. ``aggregate_equal`` treats a null or missing aggregate as 0. An empty suite returns an empty report.
    """
    spark, open_table = suite_df.sparkSession, cache(open_table)
    rows = suite_df.take(MOST_CHECKS + 1)
    if len(rows) > MOST_CHECKS:
        raise ValueError(
            f"A suite may hold {MOST_CHECKS} checks at most; split this one."
        )
    checks, invalid_rows = [], []
    for row in rows:
        try:
            checks.append(_validate_check(spark, _row_to_check(row), open_table))
        except ValueError as error:
            invalid_rows.append(
                (
                    row.check_name,
                    row.table_name,
                    row.check_type,
                    row.severity or "error",
                    str(error),
                )
            )
    reports = (
        [
            run_suite(
                {name: open_table(name) for name in referenced_tables(checks)}, checks
            )
        ]
        if checks
        else []
    )
    return union_all([*reports, _invalid_report(spark, invalid_rows)]).select(
        *_REPORT_COLUMNS
    )


def _row_to_check(row: Row) -> Check:
    if row.check_type not in _REQUIRED_FIELDS:
        raise ValueError("unknown type")
    if row.severity not in (None, *SEVERITIES):
        raise ValueError("unknown severity")
    for columns in [
        ("check_name",),
        ("table_name",),
        ("expression",),
        *_REQUIRED_FIELDS[row.check_type],
    ]:
        if all(row[column] is None for column in columns):
            raise ValueError(f"needs {' or '.join(columns)}")
    common_fields = {
        "name": row.check_name,
        "shown_kind": row.check_type,
        "severity": row.severity or "error",
    }
    return Check(
        row.table_name,
        **{"where": row.row_condition, **common_fields, **_parse_check_definition(row)},
    )


def _parse_check_definition(row: Row) -> Mapping[str, object]:
    """Map a row's check type to its catalog kind and kind-specific fields."""
    expression = row.expression
    by = row.group_by or []
    bounds = {"low": row.min_value, "high": row.max_value}
    if None in by:
        raise ValueError("group_by holds a null")
    group_cols = list(map(quoted, by))
    match row.check_type:
        case "not_null":
            return {"kind": "not_null", "column": expression}
        case "is_true":
            return {"kind": "custom", "options": {"holds": expression}}
        case "range":
            return {"kind": "range", "column": expression, "options": bounds}
        case "regex":
            return {
                "kind": "regex",
                "column": expression,
                "options": {"patterns": row.pattern},
            }
        case "relationship":
            options = {"parent_column": row.other_column}
            return {
                "kind": "relationship",
                "column": expression,
                "other": row.other_table,
                "options": options,
            }
        case "accepted_values":
            return {
                "kind": "accepted_values",
                "column": expression,
                "options": {"values": row.value_set},
            }
        case "unique":
            where = f"({row.row_condition or 'true'}) AND ({expression}) IS NOT NULL"
            return {
                "kind": "unique_combination",
                "where": where,
                "options": {"columns": [*group_cols, expression]},
            }
        case "aggregate_range":
            return {
                "kind": "aggregate",
                "options": {"aggregate": expression, "by": by, **bounds},
            }
        case _:
            # Wrap the join key in a struct so that null groups match across the two tables.
            join_key = [f"struct({', '.join(group_cols)})"] if group_cols else []
            options = {
                "aggregate": expression,
                "by": join_key,
                "tolerance": row.tolerance,
            }
            return {
                "kind": "same_aggregate",
                "other": row.other_table,
                "options": options,
            }


def _validate_check(
    spark: SparkSession, check: Check, open_table: Callable[[str], DataFrame]
) -> Check:
    """Return the check after verifying that its tables exist and its query passes Spark's analysis."""
    tables = {}
    for name in sorted(referenced_tables([check])):
        try:
            tables[name] = open_table(name)
        except (FileNotFoundError, KeyError) as error:
            raise ValueError(f"unknown table {name}") from error
    try:
        find_violations(tables, check)
        if check.kind == "regex":
            # Spark compiles regex patterns lazily, so evaluate this one to surface syntax errors.
            spark.sql(f"VALUES ('' RLIKE {literal(check.options['patterns'])})").first()
    except (AnalysisException, SparkRuntimeException) as error:
        condition = (error.getCondition() or "invalid SQL").partition(".")[0]
        name = (error.getMessageParameters() or {}).get("objectName", "")
        is_unresolved = condition == "UNRESOLVED_COLUMN"
        raise ValueError(
            f"unknown column {name.strip('`')}"
            if is_unresolved
            else f"refused: {condition}"
        ) from error
    return check


def _invalid_report(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    schema = "check_name string, table_name string, check_type string, severity string, problem string"
    result_cols = {"failures": lit(None).cast("long"), "status": lit("invalid")}
    return spark.createDataFrame(rows, schema).withColumns(result_cols)
