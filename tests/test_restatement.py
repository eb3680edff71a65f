"""Tests that restated marts match a full rebuild and the restatement log stays consistent across retries."""

from __future__ import annotations

import pytest

from tapmart.models.marts import DAILY_RIDERSHIP, MARTS, STOP_PERFORMANCE
from tapmart.models.staging import stage_transactions
from tapmart.models.trips import enrich_trips
from tapmart.plans.restatement import RestatedMarts
from tests.builders import day, feed
from tests.comparison import assert_rows_equal
from tests.faults import stopped_at_commit


def test_retried_restatement_is_idempotent_and_matches_full_rebuild(
    spark, warehouse, taps
):
    other_corridor_tap = {
        "corridor_id": "7",
        "tap_in_stops": "K0007W",
        "tap_in_time": "2023-04-04 08:00:00",
    }
    unchanged_tap = {
        "corridor_id": "9",
        "tap_in_stops": "K0009E",
        "tap_in_time": "2023-04-09 08:00:00",
        "pay_amount": 9000.0,
    }
    marts = RestatedMarts(warehouse)
    marts.initialize(taps({}, other_corridor_tap, unchanged_tap, {"tap_in_time": None}))
    daily_table = marts.marts[DAILY_RIDERSHIP]
    (unchanged_partition,) = [
        folder for folder in daily_table.folders() if folder.endswith("2023-04-09")
    ]
    deliveries_df = feed(
        spark,
        {"delivery_no": 1, "trans_id": "T2"},
        {"delivery_no": 2, "trans_id": "T4", "corridor_id": None},
        {"delivery_no": 3, "trans_id": "late", "pay_card_id": "0000000000000025"},
    )

    with stopped_at_commit(STOP_PERFORMANCE.name):
        marts.apply(deliveries_df)
    assert marts.marts[STOP_PERFORMANCE].read().count() == 3
    marts.apply(deliveries_df)

    rebuilt_trips_df = enrich_trips(
        stage_transactions(
            taps({}, {}, unchanged_tap, {"pay_card_id": "0000000000000025"})
        )
    )
    for mart in MARTS:
        assert_rows_equal(marts.marts[mart].read(), mart.build(rebuilt_trips_df))
    assert unchanged_partition in daily_table.folders()
    log_df = marts.log.read()
    assert log_df.select("update_no").distinct().count() == 1
    assert_rows_equal(
        log_df.filter(log_df.mart == DAILY_RIDERSHIP.name).select(
            "corridor_id", "trip_date", *log_df.columns[-7:]
        ),
        [
            ("41", day("2023-04-03"), "changed", 1, 3, 1, 2, 3500.0, 10500.0),
            ("41", None, "removed", 1, 0, 1, 0, 3500.0, None),
            ("7", day("2023-04-04"), "removed", 1, 0, 1, 0, 3500.0, None),
        ],
    )


def test_apply_rejects_externally_built_marts(spark, warehouse, table):
    warehouse.store(DAILY_RIDERSHIP.name, table("trip_date date", "2023-04-03"))
    with pytest.raises(ValueError, match="start them over"):
        RestatedMarts(warehouse).apply(feed(spark))
