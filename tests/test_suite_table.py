"""Tests for data quality suites stored as tables, including invalid check definitions."""

from __future__ import annotations

import pytest

from tapmart.quality import suite_table
from tapmart.quality.suite_table import run_suite_table
from tapmart.queries.row_checks import stored_check_suite
from tapmart.sources.schemas import SUITE_CHECKS, to_ddl
from tests.comparison import assert_rows_equal, connect_duckdb


@pytest.fixture
def run(spark, table):
    schema = "line string, fare double, bank string"
    tables = {
        "trips": table(
            schema,
            ("a", 5.0, "x"),
            ("a", 5.0, "y"),
            ("b", 5.0, "y"),
            (None, -1.0, None),
            ("b", None, "z"),
        ),
        "copy": table(schema, ("a", 10.5, "x"), (None, -1.0, "x"), ("c", 2.0, "x")),
    }

    def run_checks(*checks: tuple[str, str, dict]):
        rows = [
            {
                "check_name": str(i),
                "table_name": "trips",
                "check_type": check_type,
                "expression": expression,
                **overrides,
            }
            for i, (check_type, expression, overrides) in enumerate(checks)
        ]
        return run_suite_table(
            spark.createDataFrame(rows, to_ddl(SUITE_CHECKS)).coalesce(1),
            tables.__getitem__,
        )

    return run_checks


def test_failure_counts_for_each_check_type(run):
    by_line = {"group_by": ["line"]}
    against_copy = {"other_table": "copy"}
    cases = [
        ("not_null", "fare", {"other_table": "ignored", "pattern": "("}, 1, "error"),
        ("not_null", "fare", {"row_condition": "line = 'a'"}, 0, "pass"),
        ("is_true", "fare > 0", {"severity": "warn"}, 1, "warn"),
        ("range", "fare", {"max_value": 4.0}, 3, "error"),
        ("regex", "bank", {"pattern": "[xz]"}, 2, "error"),
        (
            "relationship",
            "line",
            {**against_copy, "other_column": "line", "row_condition": "bank = 'y'"},
            1,
            "error",
        ),
        ("accepted_values", "upper(bank)", {"value_set": ["X"]}, 2, "error"),
        ("unique", "bank", {"group_by": []}, 1, "error"),
        ("unique", "bank", by_line, 0, "pass"),
        ("unique", "nullif(fare, 5)", by_line, 0, "pass"),
        ("aggregate_range", "count(*)", {**by_line, "min_value": 2.0}, 1, "error"),
        (
            "aggregate_range",
            "count(*)",
            {"row_condition": "line = 'yard'", "min_value": 1.0},
            1,
            "error",
        ),
        (
            "aggregate_range",
            "sum(fare)",
            {"row_condition": "line = 'yard'", "min_value": 1.0},
            0,
            "pass",
        ),
        # Lines b and c each exist in only one table. Line a is within tolerance, and the null groups match.
        (
            "aggregate_equal",
            "sum(fare)",
            {**by_line, **against_copy, "tolerance": 0.5},
            2,
            "error",
        ),
        (
            "aggregate_equal",
            "count(*)",
            {**against_copy, "row_condition": "fare < 0"},
            0,
            "pass",
        ),
    ]
    report_df = run(*(case[:3] for case in cases)).select(
        "check_name", "check_type", "failures", "status", "problem"
    )
    assert_rows_equal(
        report_df, [(str(i), case[0], *case[3:], None) for i, case in enumerate(cases)]
    )


def test_invalid_check_is_reported_without_blocking_other_checks(run):
    cases = [
        ("spelling", "bank", {}, "unknown type"),
        ("not_null", "bank", {"severity": "fatal"}, "unknown severity"),
        ("not_null", "bank", {"table_name": "buses"}, "unknown table buses"),
        ("not_null", "device", {}, "unknown column device"),
        ("unique", "bank", {"group_by": ["depot"]}, "unknown column depot"),
        ("range", "fare", {}, "needs min_value or max_value"),
        ("relationship", "line", {"other_table": "copy"}, "needs other_column"),
        ("is_true", "fare >", {}, "refused: PARSE_SYNTAX_ERROR"),
        ("regex", "bank", {"pattern": "("}, "refused: "),
    ]
    report = {
        row.check_name: row
        for row in run(
            *(case[:3] for case in cases), ("not_null", "bank", {})
        ).collect()
    }
    assert report.pop(str(len(cases)))[-3:] == (1, "error", None)
    assert {(row.failures, row.status) for row in report.values()} == {
        (None, "invalid")
    }
    for i, (*_, expected_error) in enumerate(cases):
        assert report[str(i)].problem.startswith(expected_error)


def test_empty_suite_returns_empty_report_and_oversized_suite_raises(run, monkeypatch):
    assert_rows_equal(run(), [])
    monkeypatch.setattr(suite_table, "MOST_CHECKS", 1)
    with pytest.raises(ValueError, match="at most"):
        run(("not_null", "bank", {}), ("not_null", "fare", {}))


def build_failures_sql(check: dict) -> str:
    """Build a DuckDB query that returns one row per failure for a valid check definition."""
    expr = f"({check['expression']})"
    group_cols = check["group_by"] or []
    tolerance = check["tolerance"] or 0
    group_by = f"GROUP BY {', '.join(group_cols)}" if group_cols else ""
    from_source, from_other = (
        f"FROM {check[field]} WHERE ({check['row_condition'] or 1})"
        for field in ("table_name", "other_table")
    )
    low, high = (
        "NULL" if check[bound] is None else check[bound]
        for bound in ("min_value", "max_value")
    )
    parent_keys_sql = f"SELECT {check['other_column']} AS parent FROM {check['other_table']} WHERE parent IS NOT NULL"
    keys = "".join(f"{column}, " for column in group_cols)
    signed_aggs_sql = f"SELECT {keys}{expr} AS part {from_source} {group_by} UNION ALL SELECT {keys}-{expr} {from_other} {group_by}"
    return {
        "not_null": f"{from_source} AND {expr} IS NULL",
        "is_true": f"{from_source} AND NOT {expr}",
        "range": f"{from_source} AND {expr} NOT BETWEEN {low} AND {high}",
        "regex": f"{from_source} AND NOT regexp_matches({expr}, '{check['pattern']}')",
        "relationship": f"{from_source} AND {expr} NOT IN ({parent_keys_sql})",
        "accepted_values": f"SELECT DISTINCT {expr} {from_source} AND NOT list_contains({check['value_set']}, {expr})",
        "unique": f"SELECT 1 {from_source} AND {expr} IS NOT NULL GROUP BY {keys}{expr} HAVING count(*) > 1",
        "aggregate_range": f"SELECT {expr} {from_source} {group_by} HAVING {expr} NOT BETWEEN {low} AND {high}",
        "aggregate_equal": f"SELECT sum(part) FROM ({signed_aggs_sql}) {group_by} HAVING abs(sum(part)) > {tolerance}",
    }[check["check_type"]]


def test_stored_suite_matches_duckdb(spark, small_dir):
    report = {
        row.check_name: row for row in stored_check_suite(spark, small_dir).collect()
    }
    invalid_checks = {
        name: row.problem for name, row in report.items() if row.status == "invalid"
    }
    assert invalid_checks == {
        "device": "unknown column device_id",
        "vehicle_once": "unknown table vehicles",
        "stop_longitude": "needs min_value or max_value",
        "line_spelling": "unknown type",
    }
    with connect_duckdb(small_dir) as connection:
        definitions = connection.sql("FROM suite_checks")
        checks = [dict(zip(definitions.columns, row)) for row in definitions.fetchall()]
        valid_checks = (
            check for check in checks if check["check_name"] not in invalid_checks
        )
        expected = {
            check["check_name"]: len(connection.sql(build_failures_sql(check)))
            for check in valid_checks
        }
    assert {
        name: row.failures for name, row in report.items() if name not in invalid_checks
    } == expected
