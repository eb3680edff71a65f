"""Tests for defining, loading and running data quality suites."""

from __future__ import annotations

import pytest

from tapmart.quality.layout import IngestRequirements
from tapmart.quality.reconcile import row_differences
from tapmart.quality.rules import broken_rows
from tapmart.quality.sequences import sequence_gaps
from tapmart.quality.suite import Check, load_suite, parse_suite, run_suite
from tapmart.quality.values import in_range
from tapmart.queries.layers import raw_taps
from tests.builders import values
from tests.comparison import assert_rows_equal, get_physical_plan


def test_status_follows_severity_and_tolerance(table):
    checks = [
        Check("t", "not_null", "x"),
        Check("t", "not_null", "x", severity="warn", name="lenient"),
        Check("t", "not_null", "x", tolerated=2),
    ]
    report_df = run_suite({"t": table("x int", None, None, 1)}, checks).orderBy(
        "check_no"
    )
    assert values(report_df, "status") == ["error", "warn", "pass"]
    assert values(report_df, "check_name") == [
        "t.x.not_null",
        "lenient",
        "t.x.not_null",
    ]


@pytest.mark.parametrize(
    "file_name, text",
    [
        (
            "suite.toml",
            't = [{ check = "range", column = "x", low = 1, severity = "warn" }]',
        ),
        (
            "suite.json",
            '{"t": [{"check": "range", "column": "x", "low": 1, "severity": "warn"}]}',
        ),
        ("suite.yaml", "t:\n  - {check: range, column: x, low: 1, severity: warn}"),
    ],
)
def test_load_suite_supports_toml_json_and_yaml(tmp_path, file_name, text):
    if file_name.endswith("yaml"):
        pytest.importorskip("yaml")
    (tmp_path / file_name).write_text(text)
    assert load_suite(tmp_path / file_name) == [
        Check("t", "range", "x", {"low": 1}, severity="warn")
    ]


@pytest.mark.parametrize(
    "entry",
    [
        {"check": "not_nul", "column": "x"},
        {"column": "x"},
        {"check": "not_null"},
        {"check": "not_null", "column": "x", "severity": "fatal"},
        {"check": "range", "column": "x", "minimum": 1},
        {"check": "mean", "column": "x"},
        {"check": "sequential", "column": "x", "intervall": 2},
        {"check": "like", "column": "x", "patterns": "a%", "match_on": "most"},
    ],
)
def test_parse_suite_rejects_invalid_check_definitions(entry):
    with pytest.raises(ValueError, match=r"^t[.:]"):
        parse_suite({"t": [entry]})


def test_checks_accept_sql_expressions_as_columns(table):
    df = table(
        "the.line string, t timestamp_ntz, n int",
        ("a", "2023-04-01 08:00", 1),
        ("A ", "2023-04-03 09:00", 2),
        ("b", "2023-04-09 07:00", 9),
    )
    line_expr = "trim(lower(`the.line`))"
    definitions = [
        {"check": "sum", "column": "n * 2", "by": line_expr, "high": 6},
        {"check": "median", "column": "n * 2", "by": line_expr, "high": 3},
        {"check": "sequential", "column": "date(t)", "unit": "day", "by": line_expr},
        {
            "check": "increasing",
            "column": "hour(t)",
            "order_by": "date(t)",
            "key": "n + 1",
        },
        {"check": "exclusive_ranges", "lower": "n", "upper": "n + 2", "by": line_expr},
        {"check": "within_sigmas", "column": "-n", "by": "the.line", "sigmas": 1},
        {
            "check": "fresh",
            "column": "date(t)",
            "unit": "day",
            "interval": 2,
            "as_of": "2023-04-10",
            "by": line_expr,
        },
        {"check": "consistent_casing", "column": "trim(`the.line`)"},
        {"check": "same_row_count", "by": line_expr, "other_where": "n > 1"},
    ]
    assert values(
        run_suite({"t": df}, parse_suite({"t": definitions})), "failures"
    ) == [1] * len(definitions)


def test_unknown_table_error_includes_table_name(table):
    with pytest.raises(ValueError, match="parents"):
        run_suite(
            {"t": table("x int")}, [Check("t", "relationship", "x", other="parents")]
        )


def test_checks_with_same_grouping_share_one_scan(spark, tiny_dir):
    taps_df = raw_taps(spark, tiny_dir)
    checks = [
        *(Check("taps", "not_null", column) for column in taps_df.columns),
        Check("taps", "range", "pay_amount", {"low": 0}, where="direction = 1"),
        *(
            Check("taps", "accepted_values", column, {"values": [0]})
            for column in ("direction", "pay_amount")
        ),
        *(
            Check("taps", check_type, "pay_amount", {"low": 0, "by": "corridor_id"})
            for check_type in ("min", "mean", "stdev")
        ),
    ]
    assert (
        get_physical_plan(run_suite({"taps": taps_df}, checks)).count("FileScan") == 2
    )


def test_failing_rows_retain_all_columns(table):
    assert_rows_equal(
        broken_rows(
            table("id int, x int", (1, -1), (2, 0), (3, None)), in_range("x", 0)
        ),
        [(1, -1)],
    )


def test_precision_rounds_doubles_and_decimals_only(spark):
    left_df, right_df = (
        spark.sql(f"SELECT {n}D AS x, {n}BD AS y, 14 AS z") for n in ("1.231", "1.234")
    )
    assert row_differences(left_df, right_df, precision=2).isEmpty()
    assert row_differences(left_df, right_df, precision=3).count() == 2


def test_row_differences_rejects_mismatched_columns(table):
    with pytest.raises(ValueError, match="extra"):
        row_differences(table("id int", 1), table("ID int, extra int", (1, 2)))


def test_sequence_gaps_aggregates_duplicates_before_sorting(spark, tight_limits):
    df = spark.range(3000).selectExpr("if(id < 1000, id, 500) AS n")
    assert_rows_equal(
        sequence_gaps(df, "n").select("n", "previous.n", "occurrences"),
        [(500, 500, 2000)],
    )


def test_ingest_audit_reports_all_failures(table):
    requirements = IngestRequirements(
        5, ["ID", "fare", "time"], {"id": 0.25, "fare": 0.5}
    )
    assert_rows_equal(
        requirements.audit(table("id int", 1, 2, 3, None)),
        [
            ("row_count", 4.0, 5.0, False, None),
            ("required_columns", 2.0, 0.0, False, "fare, time"),
            ("id_nulls", 0.25, 0.25, True, None),
            ("fare_nulls", 1.0, 0.5, False, None),
        ],
    )


def test_ingest_audit_can_treat_all_null_column_as_missing(table):
    requirements = IngestRequirements(0, ["id", "fare"], {})
    df = table("id int, fare int", (1, None))
    assert values(requirements.audit(df).filter("NOT passed"), "detail") == []
    assert values(
        requirements.audit(df, filled_in=["FARE"]).filter("NOT passed"), "detail"
    ) == ["fare"]
