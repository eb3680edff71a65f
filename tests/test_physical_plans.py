"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from tapmart.models import checks, marts
from tapmart.plans.build import build_warehouse, store_marts
from tapmart.queries import calendars, row_checks, sequence_checks
from tapmart.queries.equivalents import equivalent_sql
from tapmart.queries.layers import build_inputs, enriched_trips
from tests.comparison import assert_matches_sql, get_physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 10_000,
            "spark.sql.debug.maxToStringFields": 1000,
        }
    )


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


def test_enrichment_is_single_pass_without_shuffle(spark, small_dir):
    plan = get_physical_plan(enriched_trips(spark, small_dir))
    assert "Exchange" not in plan and "PushedFilters: [IsNotNull(corridor_id)]" in plan
    assert plan.count("ASIN") == 1


def test_mart_prunes_columns_and_does_not_sort_trips(spark, small_dir):
    plan = get_physical_plan(marts.surge_analysis(enriched_trips(spark, small_dir)))
    keys = {"corridor_id", "tap_in_time"}
    assert get_scanned_columns(plan) == [
        keys | {"corridor_name"},
        keys | {"pay_card_id"},
    ]
    assert "Sort" not in plan[plan.index("Union") :]


def test_stored_marts_share_four_scans_and_match_sql(spark, warehouse, odd_dir):
    with mock.patch.object(marts, "materialize", wraps=marts.materialize) as marts_spy:
        with mock.patch.object(warehouse, "store", wraps=warehouse.store) as store_spy:
            stored = store_marts(warehouse, marts.MARTS, enriched_trips(spark, odd_dir))
    computed = [
        call.args[-1].alias("unexecuted")
        for call in marts_spy.call_args_list + store_spy.call_args_list
    ]
    assert sum(get_physical_plan(df).count("FileScan") for df in computed) == 4
    for mart, df in zip(marts.MARTS, stored):
        assert_matches_sql(df, equivalent_sql(mart.name), odd_dir)


def scans_of_taps(rows) -> int:
    return len(
        re.findall(
            r"FileScan.*/taps\.parquet", get_physical_plan(rows.alias("unexecuted"))
        )
    )


def test_full_build_with_checks_and_summary_scans_taps_six_times(
    spark, warehouse, odd_dir
):
    with (
        mock.patch.object(marts, "materialize", wraps=marts.materialize) as marts_spy,
        mock.patch.object(
            checks, "materialize", wraps=checks.materialize
        ) as checks_spy,
        mock.patch.object(warehouse, "store", wraps=warehouse.store) as store_spy,
    ):
        summary = build_warehouse(warehouse, *build_inputs(spark, odd_dir)).summary()
    computed = [
        call.args[-1]
        for spy in (marts_spy, checks_spy, store_spy)
        for call in spy.call_args_list
    ]
    assert sum(map(scans_of_taps, [*computed, summary])) == 6


def test_dense_series_pushes_down_time_range_filter(spark, small_dir):
    plan = get_physical_plan(calendars.dense_hourly_ridership(spark, small_dir))
    assert (
        "GreaterThanOrEqual(tap_in_time,2023-04-01T00:00), LessThan(tap_in_time,2023-05-01T00:00)"
        in plan
    )


def test_multiple_distinct_counts_avoid_expand(spark, small_dir):
    assert "Expand" not in get_physical_plan(
        marts.corridor_stats(enriched_trips(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        row_checks.check_row_values,
        row_checks.check_column_pairs,
        row_checks.check_text_lengths,
        row_checks.check_like_patterns,
        row_checks.check_regex_patterns,
    ],
)
def test_row_checks_share_one_scan_without_shuffle(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [sequence_checks.check_monotonic, sequence_checks.check_sequence_gaps]
)
def test_global_sequence_checks_avoid_single_partition(spark, small_dir, query):
    assert "SinglePartition" not in get_physical_plan(query(spark, small_dir))
