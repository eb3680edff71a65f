"""Tests for jobs that write tables: idempotency, failure recovery and preservation of unaffected data."""

from __future__ import annotations

import pytest

from tapmart.models.marts import MARTS, daily_ridership
from tapmart.models.staging import stage_transactions
from tapmart.models.trips import enrich_trips
from tapmart.plans.build import build_warehouse
from tapmart.plans.incremental import IncrementalDailyMart
from tapmart.plans.publish import publish_validated
from tapmart.plans.snapshots import update_name_history
from tapmart.plans.upsert import CurrentTransactions
from tests.builders import day, feed, values
from tests.comparison import assert_rows_equal
from tests.faults import stopped_at_commit

OTHER_STOP = {"tap_in_stops": "K0003E", "tap_in_stops_name": "East Gate"}


@pytest.fixture
def dimensions(table):
    return (
        table(
            "stop_id string, stop_name string, lat double, lon double",
            ("K0001N", "North Gate", -6.0, 106.5),
        ),
        table("corridor_id string, corridor_name string", ("41", "North - South")),
    )


def test_strict_build_continues_on_warnings_and_skips_marts_on_errors(
    spark, warehouse, taps, dimensions
):
    passed = build_warehouse(
        warehouse,
        taps({}, {}, OTHER_STOP, {"tap_in_stops": None}),
        *dimensions,
        strict=True,
    )
    assert_rows_equal(
        passed.checks.groupBy("status").count(), [("pass", 61), ("warn", 1)]
    )
    assert not passed.skipped and not passed.has_errors()
    assert (
        spark.sql(
            "SELECT count(*) FROM int_trips_enriched JOIN stg_corridors USING (corridor_id)"
        ).first()[0]
        == 4
    )

    failed = build_warehouse(
        warehouse, taps({"tap_out_time": "2023-04-03 07:00"}), *dimensions, strict=True
    )
    assert failed.skipped == [mart.name for mart in MARTS] and failed.has_errors()
    assert values(failed.checks.filter("status = 'error'"), "column_name") == [
        "duration_min"
    ]
    assert values(warehouse.read("mart_corridor_stats"), "total_trips") == [4]


def test_interrupted_build_leaves_marts_intact_and_can_be_retried(
    warehouse, taps, dimensions
):
    build_warehouse(warehouse, taps({}), *dimensions)
    new_taps = taps({}, {}, {**OTHER_STOP, "pay_amount": -1.0})
    with stopped_at_commit("mart_corridor_stats"):
        build_warehouse(warehouse, new_taps, *dimensions)
    assert values(warehouse.read("mart_corridor_stats"), "total_trips") == [1]

    rerun = build_warehouse(warehouse, new_taps, *dimensions)
    assert rerun.has_errors() and warehouse.read("check_results").count() == 62
    assert (
        values(rerun.summary().filter("relation LIKE 'mart%'"), "trip_total") == [3] * 4
    )


def test_incremental_loads_are_idempotent_and_rewrite_only_affected_partitions(
    warehouse, taps
):
    first = taps({}, {"tap_in_time": "2023-04-04 08:00"}, {"tap_in_time": None})
    late = taps(
        {},
        {"pay_card_id": "new"},
        {"tap_in_time": None},
        {"tap_in_time": "2023-04-09 08:00"},
    )
    mart = IncrementalDailyMart(warehouse)
    mart.apply_load(first, 1)
    initial_partitions = set(mart.mart.folders())

    with stopped_at_commit("mart_daily_incremental"):
        mart.apply_load(late, 2)
    assert sum(values(mart.read(), "total_trips")) == 3
    for batch, load_id in [(late, 2), (late, 2), (first, 1)]:
        mart.apply_load(batch, load_id)

    assert_rows_equal(
        mart.read().drop("last_load"),
        daily_ridership(enrich_trips(stage_transactions(first.union(late)))),
    )
    assert values(mart.read().orderBy("trip_date"), "last_load") == [2, 2, 1, 2]
    assert [path[-10:] for path in initial_partitions & set(mart.mart.folders())] == [
        "2023-04-04"
    ]


def test_incremental_loads_accumulate_without_storing_raw_trips(warehouse, taps):
    mart = IncrementalDailyMart(warehouse)
    for load_id in range(4):
        cards = [f"card {load_id}", f"card {load_id + 1}", "regular", "regular", None]
        mart.apply_load(
            taps(
                *({"pay_card_id": card, "pay_amount": float(load_id)} for card in cards)
            ),
            load_id,
        )
    measures = mart.read().select(
        "total_trips", "total_revenue", "avg_fare", "unique_riders", "last_load"
    )
    assert_rows_equal(measures, [(20, 30.0, 1.5, 6, 3)])
    assert sorted(values(mart.sightings.read(), "first_load")) == [0, 0, 0, 1, 2, 3]
    assert len(warehouse.table_names()) == 2


@pytest.fixture
def transactions(warehouse, taps):
    current = CurrentTransactions(warehouse)
    current.initialize(
        taps(
            {"trans_id": "A", "pay_amount": 1.0},
            {"trans_id": "B", "pay_amount": 1.0, "tap_in_time": "2023-04-05 08:00"},
            {"trans_id": "B", "pay_amount": 2.0, "tap_in_time": "2023-04-06 08:00"},
            {"trans_id": None},
        )
    )
    return current


@pytest.mark.parametrize("order", [(0, 1), (1, 0)])
def test_merge_is_order_independent_and_idempotent(spark, transactions, order):
    update = {
        "delivery_no": 1,
        "trans_id": "A",
        "revision": 3,
        "pay_amount": None,
        "tap_in_time": "2023-04-20 08:00",
    }
    null_id_row = {"delivery_no": 3, "trans_id": None}
    feeds = [
        feed(
            spark,
            update,
            {"delivery_no": 2, "trans_id": "C", "pay_amount": 5.0},
            null_id_row,
            null_id_row,
        ),
        feed(
            spark,
            {"delivery_no": 4, "trans_id": "A", "revision": 2},
            {"delivery_no": 5, "trans_id": "C"},
        ),
    ]
    initial_partitions = set(transactions.table.folders())
    for index in (*order, 0):
        transactions.merge(feeds[index])

    expected = [
        ("A", None, 3, "updated"),
        ("B", 2.0, None, "kept"),
        ("C", 3500.0, None, "inserted"),
    ]
    assert_rows_equal(
        transactions.read().select("trans_id", "pay_amount", "revision", "action"),
        expected,
    )
    assert initial_partitions <= set(transactions.table.folders())
    transactions.compact()
    assert_rows_equal(
        transactions.table.read().select(
            "trans_id", "pay_amount", "revision", "action"
        ),
        expected,
    )
    assert_rows_equal(
        transactions.quarantine.read().select("line_no", "delivery_no"),
        [(4, None), (None, 3)],
    )
    assert [
        path[-10:] for path in initial_partitions & set(transactions.table.folders())
    ] == ["2023-04-06"]


def test_interrupted_merge_leaves_table_unchanged(spark, transactions):
    correction = feed(
        spark, {"delivery_no": 1, "trans_id": "A"}, {"delivery_no": 2, "trans_id": None}
    )
    with stopped_at_commit("current_transactions"):
        transactions.merge(correction)
    assert values(transactions.read(), "action") == ["kept", "kept"]
    transactions.merge(correction)
    assert sorted(values(transactions.read(), "action")) == ["kept", "updated"]
    assert transactions.quarantine.read().count() == 2


def test_republishing_overwrites_published_and_quarantined_rows(warehouse, taps):
    export = taps({}, {"pay_amount": -5.0})
    publish_validated(warehouse, export)
    result = publish_validated(warehouse, export)
    assert values(result.published, "line_no") == [1]
    assert_rows_equal(
        result.quarantine, export.filter("line_no = 2").selectExpr("*", "'bad_fare'")
    )
    assert any(
        path.endswith("published/trip_date=2023-04-03")
        for path in warehouse.table("validated_taps").folders()
    )


def test_name_history_persists_across_exports_and_updates_are_idempotent(
    warehouse, taps
):
    april = [("2023-04-01", "Old"), ("2023-04-30", "Typo")]
    may = [("2023-04-30", "Old"), ("2023-05-01", "Old"), ("2023-05-09", "New")]
    for export in (april, may, may):
        df = taps(
            *({"tap_in_time": date, "corridor_name": name} for date, name in export)
        )
        history = update_name_history(warehouse, enrich_trips(stage_transactions(df)))
    assert_rows_equal(
        history.select("version_no", "corridor_name", "valid_from", "valid_to"),
        [
            (1, "Old", day("2023-04-01"), day("2023-05-09")),
            (2, "New", day("2023-05-09"), None),
        ],
    )
