"""Test reports against small, hand-calculated examples, independently of their SQL."""

from __future__ import annotations

import math

import pytest

from tapmart.models import corridors, dashboard, flows, lengths, riders, stops
from tapmart.models.dimensions import backfill_trips
from tapmart.models.staging import stage_transactions
from tapmart.models.trips import enrich_trips
from tapmart.queries.calendars import fiscal_period_calendar
from tapmart.queries.dashboard import dashboard_recent_trend
from tapmart.sources.tap_csv import detect_header_drift
from tests.builders import at, day, values
from tests.comparison import assert_rows_equal


@pytest.fixture
def trips(taps):
    return lambda *overrides: enrich_trips(stage_transactions(taps(*overrides)))


def test_recent_trend_ends_on_last_complete_day(spark, taps, tmp_path):
    tap_dates = ["2023-04-02", *["2023-04-23"] * 2, *["2023-04-30"] * 3, "2023-05-01"]
    taps(*({"tap_in_time": date} for date in tap_dates)).write.parquet(
        str(tmp_path / "taps.parquet")
    )
    trend = dashboard_recent_trend(spark, str(tmp_path)).orderBy("trip_date").collect()
    assert (len(trend), trend[0].trip_date) == (28, day("2023-04-03"))
    assert trend[-1] == (day("2023-04-30"), "Sun", 17, 3, 2, 50.0)


def test_every_order_date_has_exactly_one_fiscal_period(spark, table, tmp_path):
    orders_df = table(
        "o_orderkey bigint, o_orderdate timestamp_ntz",
        (1, "2023-01-01"),
        (2, "2023-12-31"),
    )
    orders_df.write.parquet(str(tmp_path / "orders.parquet"))
    calendar = fiscal_period_calendar(spark, str(tmp_path)).collect()
    periods = {
        row.date_day: (row.fiscal_year_number, row.fiscal_period_number)
        for row in calendar
    }
    assert len(calendar) == len(periods) == 365
    expected = {
        "2023-01-01": (2022, 12),
        "2023-01-28": (2022, 12),
        "2023-01-29": (2023, 1),
        "2023-12-31": (2023, 12),
    }
    assert {date: periods[day(date)] for date in expected} == expected


def test_revenue_yield_includes_suspect_trips_and_reports_them_separately(table):
    rows = [
        ("a", 10.0, 2.0),
        ("a", 20.0, 598.0),
        ("a", None, 5.0),
        ("a", 7.0, None),
        ("b", 0.0, 4.0),
    ]
    assert_rows_equal(
        corridors.revenue_per_passenger_km(
            table("corridor_id string, pay_amount double, distance_km double", *rows)
        ),
        [
            ("a", 4, False, 2, 600.0, 30.0, 1, 598.0, 20.0, 0.05),
            ("b", 1, True, 1, 4.0, 0.0, 0, None, None, 0.0),
        ],
    )


def test_surge_ranks_compare_time_slots_across_network(table):
    slots = [("a", 1, 8, 30), ("b", 1, 8, 10), ("a", 1, 9, 20), ("a", None, None, 99)]
    surge_df = table(
        "corridor_id string, day_of_week int, hour_of_day int, trip_count bigint",
        *slots,
    )
    expected = [
        (*slots[0], 100.0, 1, 0.75),
        (*slots[1], 0.0, 2, 0.25),
        (*slots[2], 50.0, 1, 1.0),
    ]
    assert_rows_equal(corridors.surge_ranks(surge_df), expected)


def test_rider_summary_counts_distinct_days_and_breaks_corridor_ties_by_id(trips):
    later_trip = {
        "corridor_id": "1",
        "tap_in_time": "2023-04-05 09:00",
        "pay_amount": None,
    }
    trips_df = trips(
        {},
        {"corridor_id": "1"},
        later_trip,
        {"tap_in_time": None},
        {"pay_card_id": None},
    )
    expected = (
        "0000000000000017",
        4,
        2,
        2,
        at("2023-04-03 08:00"),
        at("2023-04-05 09:00"),
        10500.0,
        "1",
    )
    assert_rows_equal(riders.rider_summary(trips_df), [expected])


def test_age_band_bounds_are_inclusive(trips):
    trips_df = trips(
        *({"pay_card_birth_date": year} for year in (2008, 1999, 1998, 2009, None))
    )
    expected = [
        ("15-24", 2, 1, 0.4),
        ("25-44", 1, 1, 0.2),
        ("implausible", 1, 1, 0.2),
        ("unknown", 1, 1, 0.2),
    ]
    assert_rows_equal(
        riders.rider_demographics(trips_df).drop("corridor_id", "card_sex"), expected
    )


def test_origin_destination_matrix_excludes_trips_without_tap_out_stop(trips):
    faster_trip = {"pay_card_id": "other", "tap_out_time": "2023-04-03 08:15"}
    matrix_df = flows.origin_destination_matrix(
        trips({}, {}, faster_trip, {"tap_out_stops": "X"}, {"tap_out_stops": None})
    )
    assert_rows_equal(
        matrix_df,
        [("K0001N", "K0002S", 3, 2, 25.0, 0.75), ("K0001N", "X", 1, 1, 30.0, 0.25)],
    )


def test_stop_percentiles_count_stops_with_strictly_lower_values(trips):
    trips_df = trips(
        *(
            {"tap_in_stops": stop, "pay_amount": fare}
            for stop, fare in zip("abccc", (9.0, 5.0, 1, 1, 1))
        )
    )
    scores_df = stops.score_stops_by_rank(trips_df).select(
        "stop_id", "volume_percentile", "revenue_percentile"
    )
    assert_rows_equal(
        scores_df, [("a", 0.0, 100.0), ("b", 0.0, 50.0), ("c", 100.0, 0.0)]
    )


def test_stop_id_is_backfilled_only_from_unambiguous_name(taps, table):
    stop_rows = [
        ("1", "Solo", 1.0, 2.0),
        ("2", "Twin", 3.0, 4.0),
        ("3", "Twin", 5.0, 6.0),
    ]
    null_id_taps = (
        {"tap_in_stops": None, "tap_in_stops_name": name, "corridor_name": None}
        for name in ("Solo", "Twin")
    )
    backfilled_df = backfill_trips(
        stage_transactions(taps(*null_id_taps, {"tap_in_stops": "3"})),
        table("stop_id string, stop_name string, lat double, lon double", *stop_rows),
        table("corridor_id string, corridor_name string", ("41", "Listed")),
    )
    assert_rows_equal(
        backfilled_df.select("corridor_name", "stop_id", "stop_id_source", "stop_lat"),
        [
            ("Listed", "1", "by_name", 1.0),
            ("Listed", None, "unresolved", None),
            ("North - South", "3", "given", 5.0),
        ],
    )


def test_header_drift_distinguishes_reordered_from_changed_columns(table):
    headers = {"same": "A_id,b", "swapped": "B,aid", "renamed": "aid,fare,device"}
    lines = [
        *((name, 0, header) for name, header in headers.items()),
        ("same", 1, "1,2"),
        ("same", 2, ""),
    ]
    assert_rows_equal(
        detect_header_drift(
            table("file_name string, line_id bigint, line_text string", *lines),
            ["a_id", "b"],
        ),
        [
            ("same", 2, 0, 0, True, True, 1),
            ("swapped", 2, 0, 0, True, False, 0),
            ("renamed", 3, 1, 2, False, False, 0),
        ],
    )


def test_distance_bands_are_two_kilometres_wide(trips):
    bands_df = lengths.distance_bands(
        trips({}, {}, {"tap_out_stops_lat": -7.0}, {"tap_out_stops_lat": None})
    )
    assert_rows_equal(
        bands_df.select("band", "trip_count", "total_revenue"),
        [(6, 2, 7e3), (11, 1, 3500.0), (None, 1, 3500.0)],
    )
    assert values(bands_df.filter("band = 6"), "avg_km") == [
        pytest.approx(6371 * math.radians(0.1), rel=1e-3)
    ]


def test_heatmap_returns_null_for_hours_without_data(table):
    slots = [("a", "Mon", 0, 0.5), ("a", "Mon", 23, 1.5), (None, "Mon", 1, 1.0)]
    schema = (
        "corridor_id string, day_label string, hour_of_day int, demand_index double"
    )
    heatmap_df = dashboard.surge_heatmap(table(schema, *slots)).select(
        "corridor_id", "h00", "h01", "h23"
    )
    assert_rows_equal(heatmap_df, [("a", 0.5, None, 1.5), (None, None, 1.0, None)])
