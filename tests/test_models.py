"""Test the transit models against hand-computed expected results."""

from __future__ import annotations

import math

import pytest

from tapmart.models import dashboard, dimensions, flows, marts
from tapmart.models.checks import MODEL_CHECKS, summarise_checks
from tapmart.models.staging import (
    CARD_BANKS,
    CARD_SEXES,
    stage_corridors,
    stage_stops,
    stage_transactions,
)
from tapmart.models.trips import enrich_trips
from tapmart.models.validation import with_outcome
from tests.builders import at, day, values
from tests.comparison import assert_rows_equal


@pytest.fixture
def trips(taps):
    return lambda *overrides: enrich_trips(stage_transactions(taps(*overrides)))


def test_staging_drops_only_taps_with_null_corridor(taps):
    dirty_row = {"corridor_id": "", "trans_id": None, "pay_card_bank": " DKI"}
    staged = stage_transactions(taps({"corridor_id": None}, dirty_row))
    assert staged.select("line_no", "card_bank", "age_years").collect() == [
        (2, " dki", 33)
    ]
    assert "Test Rider" not in staged.first()


def test_staging_rounds_half_to_even(taps):
    staged = stage_transactions(
        taps(*({"stop_end_seq": n} for n in (2.5, 3.5, 2.7, -0.5, 3e9, math.nan, None)))
    )
    assert values(staged, "tap_out_seq") == [2, 4, 3, 0, None, None, None]


def test_staging_drops_dimension_rows_with_null_id(table):
    blank_stop = ("", None, None, None)
    stops = table(
        "stop_id string, stop_name string, lat double, lon double",
        (None, "x", 1.0, 1.0),
        blank_stop,
    )
    corridors = table(
        "corridor_id string, corridor_name string", (None, "x"), ("1", None)
    )
    assert_rows_equal(stage_stops(stops), [blank_stop])
    assert_rows_equal(stage_corridors(corridors), [("1", None)])


def test_enrichment(trips):
    enriched = trips(
        {
            "tap_in_time": "2023-04-02 10:00:50",
            "tap_out_time": "2023-04-02 10:01:10",
            "tap_out_stops_lat": -7.0,
        },
        {"tap_out_stops": None},
        {"tap_out_stops_lon": None},
        {"tap_in_time": None, "tap_in_stops_lat": None},
    )
    assert enriched.select(enriched.columns[-6:]).collect() == [
        (day("2023-04-02"), 10, 7, 1, 111.195, True),
        (day("2023-04-03"), 8, 1, None, None, False),
        (day("2023-04-03"), 8, 1, 30, None, True),
        (None, None, None, None, None, False),
    ]


def test_stop_coordinate_lookup_preserves_unmatched_trips(taps, table):
    stops = table("stop_id string, lat double, lon double", ("K0001N", 1.0, 2.0))
    enriched = enrich_trips(
        stage_transactions(taps({}, {"tap_in_stops": "new"}, {"tap_in_stops": None})),
        stops,
    )
    assert_rows_equal(
        enriched.select("line_no", "stop_lat", "stop_lon"),
        [(1, 1.0, 2.0), (2, None, None), (3, None, None)],
    )


def test_daily_ridership_ignores_null_fares_and_deduplicates_riders_across_corridor_names(
    trips,
):
    mart = marts.daily_ridership(
        trips({}, {"pay_amount": 0.0, "corridor_name": "Via Z"}, {"pay_amount": None})
    )
    assert_rows_equal(
        mart, [(day("2023-04-03"), "41", "Via Z", 3, 3, 0, 3500.0, 1750.0, 1)]
    )


def test_daily_and_corridor_marts_define_complete_trips_differently(trips):
    df = trips({}, {"tap_out_stops_lat": None}, {"tap_out_stops": None})
    assert values(marts.daily_ridership(df), "complete_trips") == [2]
    assert marts.corridor_stats(df).select(
        "complete_trips", "completion_rate_pct"
    ).collect() == [(1, 33.33)]


@pytest.mark.parametrize(
    "fares, scores",
    [
        ({"a": [0.0], "b": [50.0, 50.0], "c": [50.0, 0.0, None]}, [0.0, 75.0, 75.0]),
        (
            {"a": [None], "b": [50.0, 50.0], "c": [200.0, 0.0, 0.0]},
            [-50.0, 25.0, 100.0],
        ),
        ({"a": [10.0, 20.0]}, [None]),
    ],
)
def test_stop_scores(trips, fares, scores):
    boardings = trips(
        *(
            {"tap_in_stops": stop, "pay_amount": fare}
            for stop in fares
            for fare in fares[stop]
        )
    )
    assert_rows_equal(
        marts.stop_performance(boardings).select("stop_id", "performance_score"),
        zip(fares, scores),
    )


def test_corridor_average_excludes_empty_time_slots(trips):
    mart = marts.surge_analysis(trips({}, {}, {}, {"tap_in_time": "2023-04-09 23:00"}))
    assert marts.SURGE_ANALYSIS.ordered(mart).select(
        "hour_of_day", "demand_index"
    ).collect() == [(8, 1.5), (23, 0.5)]


def test_reconciliation_detects_missing_and_extra_trips(trips):
    source = trips({}, {}, {"corridor_id": "7"})
    mismatched_daily = marts.daily_ridership(
        trips({}, {"corridor_id": "7"}, {"corridor_id": "9"})
    )
    corridors = marts.corridor_stats(source)
    surge = marts.surge_analysis(source)
    totals = marts.reconcile_trip_totals(source, mismatched_daily, corridors, surge)
    assert_rows_equal(
        totals,
        [("41", 2, 1, 2, 2, False), ("7", 1, 1, 1, 1, True), ("9", 0, 1, 0, 0, False)],
    )


def test_summed_daily_riders_count_a_card_once_per_day(trips):
    df = trips({}, {"tap_in_time": "2023-04-04 08:00"})
    daily = marts.daily_ridership(df)
    assert_rows_equal(dashboard.kpis(daily), [(2, 7000.0, 1, 2)])
    assert_rows_equal(dashboard.kpis(daily, df), [(2, 7000.0, 1, 2, 1)])


def test_corridors_can_be_ranked_by_trips_or_by_revenue(trips):
    corridors = marts.corridor_stats(
        trips({}, {}, {"corridor_id": "7", "pay_amount": 20000.0})
    )
    assert values(dashboard.top_corridors(corridors, 1), "corridor_id") == ["41"]
    assert values(
        dashboard.top_corridors(corridors, 1, rank_by="total_revenue"), "corridor_id"
    ) == ["7"]


def test_extract_stops_uses_first_tap_with_non_null_attributes(taps):
    df = taps(
        {"line_no": 9, "tap_in_stops_name": "A later name"},
        {"line_no": 1, "tap_in_stops_name": "No longitude", "tap_in_stops_lon": None},
        {"line_no": 5, "tap_in_stops_name": "", "tap_in_stops_lat": 0.0},
    )
    assert_rows_equal(dimensions.extract_stops(df), [("K0001N", "", 0.0, 106.5)])


def test_reverted_corridor_name_starts_new_version(trips):
    names = [(1, "A"), (2, "X"), (2, "A"), (5, "B"), (6, None), (9, "A")]
    df = trips(
        *(
            {"tap_in_time": f"2023-04-0{n} 08:00", "corridor_name": name}
            for n, name in names
        )
    )
    assert_rows_equal(
        dimensions.corridor_name_history(dimensions.daily_corridor_names(df)),
        [
            ("41", 1, "A", day("2023-04-01"), day("2023-04-05"), False),
            ("41", 2, "B", day("2023-04-05"), day("2023-04-09"), False),
            ("41", 3, "A", day("2023-04-09"), None, True),
        ],
    )


@pytest.mark.parametrize(
    "boarding, transfers",
    [("08:29:59.999999", 0), ("08:30", 1), ("09:00", 1), ("09:00:00.000001", 0)],
)
def test_transfer_window_is_zero_to_thirty_minutes_inclusive(
    trips, boarding, transfers
):
    df = trips({}, {"corridor_id": "7", "tap_in_time": f"2023-04-03 {boarding}"})
    assert flows.corridor_transfers(df).count() == transfers


def test_gap_over_ninety_minutes_starts_new_journey(trips):
    times = ["2023-04-03 23:00", "2023-04-04 00:30", "2023-04-04 02:00:00.000001"]
    journeys = flows.link_journeys(
        flows.single_leg_journeys(trips(*({"tap_in_time": time} for time in times)))
    )
    expected = [
        (at(times[0]), at(times[1]), 2, 7000.0),
        (at(times[2]), at(times[2]), 1, 3500.0),
    ]
    assert_rows_equal(journeys.drop("card_id"), expected)
    assert_rows_equal(flows.link_journeys(journeys), journeys)


def test_validation_assigns_first_matching_outcome(taps):
    cases = [
        ("no_corridor", {"corridor_id": None, "trans_id": "X"}),
        ("no_id", {"trans_id": None, "tap_in_time": None}),
        ("duplicate", {"trans_id": "X", "tap_in_time": None}),
        ("no_time", {"tap_in_time": None, "pay_card_sex": "U"}),
        ("bad_card", {"pay_card_birth_date": None, "pay_amount": -1.0}),
        ("bad_fare", {"pay_amount": 20000.5, "tap_out_time": "2023-04-03 07:00"}),
        ("bad_duration", {"tap_out_time": "2023-04-03 13:01"}),
        (
            "published",
            {
                "pay_card_bank": "BNI",
                "pay_amount": None,
                "tap_out_time": "2023-04-03 13:00:59",
            },
        ),
    ]
    validated = with_outcome(taps(*(overrides for _, overrides in cases)))
    assert values(validated.orderBy("line_no"), "outcome") == [
        outcome for outcome, _ in cases
    ]


@pytest.mark.parametrize(
    "model, status, blocked",
    [
        ("stg_transactions", "warn", set()),
        ("stg_corridors", "error", set()),
        ("stg_stops", "error", {"int_trips_enriched", "mart_surge_analysis"}),
        ("int_trips_enriched", "error", {"mart_surge_analysis"}),
        ("mart_surge_analysis", "error", set()),
    ],
)
def test_only_upstream_errors_block_a_model(table, model, status, blocked):
    passed = [("int_trips_enriched", "pass", 0), ("mart_surge_analysis", "pass", 0)]
    summary = summarise_checks(
        table(
            "model string, status string, failures bigint", (model, status, 3), *passed
        )
    )
    assert set(values(summary.filter("blocked"), "model")) == blocked


def test_model_checks_and_validation_accept_same_card_values():
    accepted = {
        check.column: tuple(check.options["values"])
        for check in MODEL_CHECKS
        if "values" in check.options
    }
    assert (accepted["card_bank"], accepted["card_sex"]) == (CARD_BANKS, CARD_SEXES)
    assert len({check.label for check in MODEL_CHECKS}) == 62
