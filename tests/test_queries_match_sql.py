"""Test that every exact query returns the same rows as its equivalent SQL statement."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tapmart.queries.equivalents import equivalent_sql, has_equivalent_sql
from tapmart.queries.listing import discover_queries
from tapmart.runtime import session_settings
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.settings import TIGHT_LIMITS

QUERIES = discover_queries()
EXACT_QUERIES = [name for name in QUERIES if has_equivalent_sql(name)]
CSV_LOADS = ["raw_csv_load", "raw_csv_quarantine", "csv_to_marts_rebuild"]


def compare(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    assert not re.search("Cartesian|NestedLoop|EvalPython", get_physical_plan(result))
    assert_matches_sql(result, equivalent_sql(name), data_dir)


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Run the test class's selected comparisons concurrently, since each one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.cls.folder)
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with session_settings(spark, request.cls.settings), ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(compare, spark, name, data_dir) for name in query_names
        }
        pool.shutdown(cancel_futures=True)


class TestOnAMonthOfTaps:
    folder, settings = "small_dir", {}

    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_matches_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnOddRowsWithHotKeysSplit:
    folder, settings = "odd_dir", TIGHT_LIMITS

    @pytest.mark.parametrize("name", EXACT_QUERIES)
    def test_matches_sql(self, comparisons, name):
        comparisons[name].result()


class TestOnEmptyTables:
    folder, settings = "empty_dir", {}

    @pytest.mark.parametrize(
        "name", [name for name in EXACT_QUERIES if name not in CSV_LOADS]
    )
    def test_matches_sql(self, comparisons, name):
        comparisons[name].result()


@pytest.mark.parametrize("name", CSV_LOADS)
def test_empty_csv_archive_raises_file_not_found(spark, empty_dir, name):
    with pytest.raises(FileNotFoundError):
        QUERIES[name](spark, empty_dir)


def test_only_estimates_and_stored_checks_lack_equivalent_sql():
    assert QUERIES.keys() - set(EXACT_QUERIES) == {
        "approx_duration_quantiles",
        "approx_unique_riders",
        "demand_forecast",
        "exit_stop_estimate",
        "stop_demand_segments",
        "stop_flow_rank",
        "stored_check_suite",
    }
