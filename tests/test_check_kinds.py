"""Passing and failing cases for every kind of data quality check, with manually computed failure counts."""

from __future__ import annotations

import pytest

from tapmart.quality.catalog import CHECK_KINDS
from tapmart.quality.suite import parse_suite, run_suite, find_violations
from tapmart.runtime import run_concurrently
from tests import builders

TREND_PARAMS = {"column": "v", "time": "d", "as_of": "2023-04-13"}
RECENCY_PARAMS = {
    "column": "d",
    "unit": "day",
    "interval": 1,
    "as_of": "2023-04-05 06:00",
}

# Each case is (table name, check kind, options, expected failure count).
CASES = [
    ("t", "not_null", {"column": "x"}, 1),
    ("t", "not_null", {"column": "x", "where": "g = 'a'"}, 0),
    ("t", "is_null", {"column": "x"}, 4),
    ("t", "is_null", {"column": "x", "where": "id = 6"}, 0),
    ("t", "range", {"column": "x", "low": 10, "high": 40, "strict": True}, 2),
    ("t", "range", {"column": "x", "low": 10, "high": 40}, 0),
    ("t", "range", {"column": "x"}, 0),
    ("t", "in_set", {"column": "x", "values": [10, 40]}, 3),
    ("t", "in_set", {"column": "g", "values": ["a", "b"]}, 0),
    ("t", "not_in_set", {"column": "x", "values": [20, None]}, 2),
    ("t", "not_in_set", {"column": "x", "values": []}, 0),
    ("t", "greater_than", {"column": "y", "other_column": "x"}, 1),
    ("t", "greater_than", {"column": "y", "other_column": "x", "or_equal": True}, 0),
    ("t", "columns_equal", {"column": "x", "other_column": "y"}, 3),
    ("t", "columns_equal", {"column": "x", "other_column": "y", "where": "id = 2"}, 0),
    (
        "t",
        "pair_in_set",
        {"column": "g", "other_column": "x", "pairs": [["a", 20], ["b", 10]]},
        2,
    ),
    (
        "t",
        "pair_in_set",
        {
            "column": "g",
            "other_column": "x",
            "pairs": [["a", 10], ["a", 20], ["b", 40]],
        },
        0,
    ),
    ("t", "distinct_within_row", {"columns": ["id", "x", "y"]}, 2),
    ("t", "distinct_within_row", {"columns": ["id", "x"], "skip": "any_null"}, 0),
    ("t", "custom", {"holds": "x + y < 50"}, 2),
    ("t", "custom", {"holds": "x + y > 0"}, 0),
    ("t", "condition", {"column": "id", "must_be": "% 2 = 0"}, 2),
    ("t", "condition", {"column": "id", "must_be": "> 0"}, 0),
    ("t", "not_blank", {"column": "s"}, 1),
    ("t", "not_blank", {"column": "s", "trim": False}, 0),
    ("t", "length_range", {"column": "s", "low": 2, "high": 3}, 2),
    ("t", "length_range", {"column": "s", "high": 4}, 0),
    ("t", "length", {"column": "s", "length": 2}, 2),
    ("t", "length", {"column": "g", "length": 1}, 0),
    ("t", "like", {"column": "s", "patterns": "_\\%"}, 3),
    ("t", "like", {"column": "s", "patterns": ["__", "é%"], "match_on": "all"}, 3),
    ("t", "like", {"column": "s", "patterns": ["_", "__%"]}, 0),
    ("t", "not_like", {"column": "s", "patterns": ["__", "é%"]}, 1),
    ("t", "not_like", {"column": "s", "patterns": ["__", "é%"], "match_on": "all"}, 2),
    ("t", "not_like", {"column": "s", "patterns": "z%"}, 0),
    ("t", "regex", {"column": "s", "patterns": "b$", "flags": "i"}, 2),
    ("t", "regex", {"column": "s", "patterns": ["(?i)b", "[$ ]"]}, 0),
    ("t", "not_regex", {"column": "s", "patterns": r"\$$", "flags": "m"}, 1),
    ("t", "not_regex", {"column": "s", "patterns": ["b", "B"], "match_on": "all"}, 2),
    ("t", "not_regex", {"column": "s", "patterns": r"\$$"}, 0),
    ("t", "accepted_values", {"column": "x", "values": [10]}, 2),
    ("t", "accepted_values", {"column": "x", "values": [10, 20, 40]}, 0),
    ("t", "forbidden_values", {"column": "x", "values": [20]}, 1),
    ("t", "forbidden_values", {"column": "g", "values": ["z"]}, 0),
    ("t", "unique", {"column": "g"}, 2),
    ("t", "unique", {"column": "nullif(x, 20)"}, 0),
    ("t", "unique_combination", {"columns": ["g", "x"]}, 1),
    ("t", "unique_combination", {"columns": ["nullif(x, 20)"], "skip": "nothing"}, 1),
    ("t", "unique_combination", {"columns": ["x", "y"]}, 0),
    ("t", "consistent_casing", {"column": "s"}, 1),
    ("t", "consistent_casing", {"column": "s", "where": "id > 1"}, 0),
    ("t", "casing_summary", {"column": "s", "where": "id > 1"}, 1),
    ("t", "casing_summary", {"column": "g"}, 0),
    ("t", "values_within_set", {"column": "x", "values": [10, 20, 99]}, 2),
    ("t", "values_within_set", {"column": "g", "values": ["a", "b", "c"]}, 0),
    ("t", "values_cover_set", {"column": "x", "values": [10, 20, 99]}, 1),
    ("t", "values_cover_set", {"column": "x", "values": [10]}, 0),
    ("t", "values_equal_set", {"column": "x", "values": [10, 20, 99]}, 3),
    ("t", "values_equal_set", {"column": "g", "values": ["b", "a"]}, 0),
    ("t", "value_at_rank", {"column": "x", "values": [20], "rank": 2}, 1),
    ("t", "value_at_rank", {"column": "x", "values": [20]}, 0),
    (
        "t",
        "relationship",
        {"column": "x", "other": "u", "parent_column": "x", "other_where": "id <> 2"},
        3,
    ),
    ("u", "relationship", {"column": "x", "other": "t"}, 0),
    ("t", "min", {"column": "x", "by": "g", "low": 11}, 1),
    ("t", "min", {"column": "d", "equals": builders.day("2023-04-01")}, 0),
    ("t", "max", {"column": "x", "by": "g", "high": 19}, 2),
    ("t", "max", {"column": "x", "high": 0, "where": "x IS NULL"}, 0),
    ("t", "sum", {"column": "x", "by": ["g"], "equals": 50}, 1),
    ("t", "sum", {"column": "x", "equals": 90}, 0),
    ("t", "mean", {"column": "x", "high": 22.5, "strict": True}, 1),
    ("t", "mean", {"column": "x", "equals": 22.5}, 0),
    ("t", "stdev", {"column": "x", "by": "g", "high": 5.7}, 1),
    ("t", "stdev", {"column": "x", "by": "g", "high": 5.8}, 0),
    ("t", "median", {"column": "x", "by": "g", "equals": 20}, 1),
    ("t", "median", {"column": "x", "equals": 20}, 0),
    ("t", "quantile", {"column": "x", "fraction": 0.75, "high": 24}, 1),
    ("t", "quantile", {"column": "x", "fraction": 0.75, "equals": 25}, 0),
    ("t", "filled_count", {"column": "x", "equals": 5}, 1),
    ("t", "filled_count", {"column": "x", "equals": 4}, 0),
    ("t", "filled_share", {"column": "x", "by": "g", "low": 0.8}, 1),
    ("t", "filled_share", {"column": "x", "low": 0.8}, 0),
    ("t", "distinct_count", {"column": "x", "low": 3, "strict": True}, 1),
    ("t", "distinct_count", {"column": "x", "equals": 3}, 0),
    ("t", "distinct_share", {"column": "x", "by": "g", "equals": 1}, 1),
    ("t", "distinct_share", {"column": "x", "equals": 0.75}, 0),
    ("t", "row_count", {"by": "g", "equals": 3}, 1),
    ("t", "row_count", {"equals": 0, "where": "false"}, 0),
    ("t", "at_least_one", {"column": "x", "where": "false"}, 1),
    ("t", "at_least_one", {"column": "x", "by": "g"}, 0),
    ("t", "not_constant", {"column": "x", "by": "g"}, 1),
    ("t", "not_constant", {"column": "x", "where": "id = 6"}, 0),
    ("t", "totals_add_up", {"columns": ["x", "id"], "total": "y", "by": "g"}, 2),
    ("t", "totals_add_up", {"columns": ["x", "id"], "total": 106}, 0),
    ("t", "aggregate", {"aggregate": "max(x) - min(x)", "by": "g", "low": 1}, 1),
    ("t", "aggregate", {"aggregate": "max(x) - min(x)", "equals": 30}, 0),
    ("t", "custom_group", {"holds": "count(x) = count(y)", "by": "g"}, 1),
    ("t", "custom_group", {"holds": "sum(y) > sum(x)"}, 0),
    ("t", "same_rows", {"other": "u", "columns": ["g", "x"]}, 4),
    (
        "t",
        "same_rows",
        {
            "other": "u",
            "exclude": ["ID", "y", "s", "d"],
            "where": "id < 4",
            "other_where": "id < 4",
        },
        0,
    ),
    ("t", "same_value_counts", {"column": "x", "other": "u"}, 6),
    (
        "t",
        "same_value_counts",
        {
            "column": "x",
            "other_column": "y",
            "where": "x = 20",
            "other_where": "id < 3",
        },
        0,
    ),
    (
        "t",
        "same_aggregate",
        {"other": "u", "aggregate": "sum(x)", "by": "g", "tolerance": 10},
        2,
    ),
    (
        "t",
        "same_aggregate",
        {"other": "u", "aggregate": "sum(x)", "by": "g", "relative_tolerance": 0.4},
        1,
    ),
    ("t", "same_aggregate", {"aggregate": "count(1)", "by": "x"}, 2),
    (
        "t",
        "same_aggregate",
        {"other": "u", "aggregate": "max(x)", "other_aggregate": "sum(x)"},
        0,
    ),
    ("t", "same_row_count", {"other": "u", "by": "g"}, 3),
    ("t", "same_row_count", {"other": "u", "where": "g = 'a'", "factor": 1.5}, 0),
    ("t", "same_distinct_count", {"column": "x", "other": "u"}, 1),
    (
        "t",
        "same_distinct_count",
        {"column": "x", "other": "u", "other_column": "id"},
        0,
    ),
    ("t", "row_count_gap", {"other": "u"}, 2),
    ("t", "row_count_gap", {"other": "u", "by": "id"}, 0),
    ("t", "fewer_rows", {"other": "u"}, 2),
    ("t", "fewer_rows", {"other": "t"}, 1),
    ("u", "fewer_rows", {"other": "t", "by": "g"}, 0),
    ("t", "same_column_count", {"other": "u"}, 1),
    ("t", "same_column_count", {"other": "t"}, 0),
    ("t", "increasing", {"column": "x", "order_by": "id"}, 1),
    ("t", "increasing", {"column": "id", "by": "g", "step": 1}, 1),
    ("t", "increasing", {"column": "g"}, 3),
    (
        "t",
        "increasing",
        {"column": "x", "order_by": "id", "key": "id", "strict": False},
        0,
    ),
    ("u", "decreasing", {"column": "x", "order_by": "id"}, 1),
    (
        "u",
        "decreasing",
        {"column": "x", "order_by": "id", "step": 10, "where": "id > 1"},
        0,
    ),
    ("t", "sequential", {"column": "x", "interval": 10}, 2),
    ("t", "sequential", {"column": "d", "unit": "day", "by": "g"}, 1),
    ("days", "sequential", {"column": "d", "unit": "hour", "interval": 24}, 0),
    ("t", "exclusive_ranges", {"lower": "x", "upper": "y"}, 2),
    (
        "t",
        "exclusive_ranges",
        {"lower": "x", "upper": "y", "gaps": "not_allowed", "where": "x < y"},
        1,
    ),
    (
        "t",
        "exclusive_ranges",
        {"lower": "x", "upper": "y", "gaps": "required", "where": "x < y"},
        1,
    ),
    (
        "t",
        "exclusive_ranges",
        {"lower": "x", "upper": "y", "zero_length_allowed": True, "where": "id < 6"},
        0,
    ),
    ("t", "no_missing_periods", {"column": "d"}, 4),
    ("t", "no_missing_periods", {"column": "d", "every": 2, "end": "2023-04-12"}, 3),
    (
        "t",
        "no_missing_periods",
        {"column": "d", "report_where": "weekday(period_start) > 4"},
        1,
    ),
    (
        "t",
        "no_missing_periods",
        {"column": "d", "unit": "week", "start": "2023-03-27", "end": "2023-04-10"},
        0,
    ),
    ("days", "within_sigmas", {"column": "v", "by": "d"}, 1),
    ("days", "within_sigmas", {"column": "v"}, 0),
    ("days", "within_moving_sigmas", TREND_PARAMS, 1),
    (
        "days",
        "within_moving_sigmas",
        {**TREND_PARAMS, "take_diffs": False, "take_logs": False, "test_periods": 1},
        1,
    ),
    ("days", "within_moving_sigmas", {**TREND_PARAMS, "as_of": "2023-04-12 23:59"}, 0),
    ("days", "within_moving_sigmas", {**TREND_PARAMS, "highest_sigma": 1000}, 0),
    ("t", "fresh", {**RECENCY_PARAMS, "by": "g"}, 1),
    ("t", "fresh", {**RECENCY_PARAMS, "by": "g", "ignore_future": True}, 2),
    (
        "t",
        "fresh",
        {**RECENCY_PARAMS, "by": "g", "ignore_future": True, "whole_days": True},
        1,
    ),
    ("t", "fresh", {**RECENCY_PARAMS, "where": "false", "ignore_future": True}, 1),
    ("t", "fresh", {**RECENCY_PARAMS, "where": "false"}, 0),
    ("u", "column_exists", {"column": "g", "position": 1}, 1),
    ("u", "column_exists", {"column": "G"}, 0),
    ("u", "has_columns", {"columns": ["x", "y"]}, 1),
    ("u", "has_columns", {"columns": ["X", "id"]}, 0),
    ("u", "lacks_columns", {"columns": ["X", "y"]}, 1),
    ("u", "lacks_columns", {"columns": "y"}, 0),
    ("u", "columns_match", {"columns": ["x", "g", "id"], "ordered": True}, 1),
    ("u", "columns_match", {"columns": ["x", "g", "id"]}, 0),
    ("u", "column_count", {"high": 2}, 1),
    ("u", "column_count", {"low": 3}, 0),
    ("u", "column_type", {"column": "x", "types": ["bigint", "double"]}, 1),
    ("u", "column_type", {"column": "x", "types": "INTEGER"}, 0),
    ("u", "column_type", {"column": "absent", "types": "int"}, 0),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        "t": builders.table(
            spark,
            "id int, g string, x int, y int, s string, d date",
            (1, "a", 10, 20, "éb", "2023-04-01"),
            (2, "a", 20, 20, "ÉB", "2023-04-02"),
            (3, "a", 20, 30, " ", "2023-04-03"),
            (4, "b", 40, 50, "a\\$\n", "2023-04-04"),
            (6, "b", None, 60, None, "2023-04-09"),
        ),
        "u": builders.table(
            spark, "id int, g string, x int", (1, "a", 10), (2, "a", 20), (7, "c", 10)
        ),
        "days": builders.table(
            spark,
            "d date, v int",
            *((f"2023-04-{n:02d}", 100 + n % 2) for n in range(1, 12)),
            ("2023-04-12", 900),
        ),
    }


@pytest.mark.parametrize("kind", CHECK_KINDS)
def test_check_reports_expected_failures(spark, tables, kind):
    cases = [case for case in CASES if case[1] == kind]
    expected = [failures for *_, failures in cases]
    assert min(expected) == 0 < max(expected)
    checks = [
        check
        for name, _, options, _ in cases
        for check in parse_suite({name: [{"check": kind, **options}]})
    ]
    result_dfs = (
        run_suite(tables, checks),
        find_violations(tables, checks[0]),
        find_violations(tables, checks[-1]),
    )
    report, failing_case_violations, passing_case_violations = run_concurrently(
        spark, [df.collect for df in result_dfs]
    )
    assert [row.failures for row in sorted(report)] == expected
    assert failing_case_violations and not passing_case_violations
