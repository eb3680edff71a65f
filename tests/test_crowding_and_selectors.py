"""Tests for passenger load profiles, map coverage and selector choices, with manually computed expected values."""

from __future__ import annotations

import pytest

from tapmart.cli import BAD_INPUT, OK, main
from tapmart.models.crowding import load_profile
from tapmart.models.dashboard import stop_map_coverage
from tapmart.models.staging import stage_transactions
from tapmart.plans.selectors import Selector
from tests.builders import at
from tests.comparison import assert_rows_equal


def test_hourly_load_carries_forward_through_stops_without_activity(taps):
    def make_trip(
        start_seq: float, end_seq: float, time: str, stop_id: str | None
    ) -> dict:
        stop_fields = {
            "stop_start_seq": start_seq,
            "stop_end_seq": end_seq,
            "tap_in_stops": stop_id,
            "tap_out_stops": None,
        }
        return {**stop_fields, "tap_in_time": f"2023-04-03 {time}"}

    large_seq = 2_000_000_000
    trips = [
        make_trip(1, large_seq, "09:59", "b"),
        make_trip(1, 7, "09:00", "a"),
        make_trip(2.5, large_seq, "08:10", None),
    ]
    assert_rows_equal(
        load_profile(
            stage_transactions(
                taps(*trips, make_trip(7, 7, "08:00", "x"), {"direction": 2.0})
            )
        ),
        [
            ("41", 0, 1, "a", 2, 0, 2, at("2023-04-03 09:00"), 2),
            ("41", 0, 2, None, 1, 0, 3, at("2023-04-03 09:00"), 2),
            ("41", 0, 7, None, 0, 1, 2, at("2023-04-03 08:00"), 1),
            ("41", 0, large_seq, None, 0, 2, 0, None, 0),
        ],
    )


def test_largest_map_size_covers_all_stops(table):
    rows = [("b", 90.0, 3, None), ("a", 90.0, 5, None), ("c", None, 2, 7.0)]
    stops_df = table(
        "stop_id string, performance_score double, total_boardings bigint, total_revenue double",
        *rows,
    )
    coverage_df = stop_map_coverage(
        stops_df.selectExpr("*", "'' AS stop_name", "0D AS lat", "0D AS lon"), step=2
    )
    assert_rows_equal(
        coverage_df, [(2, 2, "b", 90.0, 8, 0.8, 0.0), (4, 3, "c", None, 10, 1.0, 7.0)]
    )


def test_selector_falls_back_to_default_when_table_is_missing(spark, warehouse, table):
    selector = Selector("issuers", "bank", descending=True, default=["z", "a"])
    assert_rows_equal(
        selector.choices(spark, warehouse.path),
        [(1, "z", None, None), (2, "a", None, None)],
    )
    assert_rows_equal(
        Selector("issuers", "bank", default=()).choices(spark, warehouse.path), []
    )
    with pytest.raises(FileNotFoundError):
        Selector("issuers", "bank").choices(spark, warehouse.path)
    assert main(["choices", warehouse.path, "issuers", "bank"]) == BAD_INPUT
    assert main(["choices", warehouse.path, "issuers", "bank", "--default", "z"]) == OK

    warehouse.store("issuers", table("bank string", "", None, "b", "b", "B"))
    choices_df = selector.choices(spark, warehouse.path).select(
        "position", "list_value"
    )
    assert_rows_equal(choices_df, enumerate(["b", "B", "", None], 1))
