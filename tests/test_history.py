"""Tests for trip history loads with differing source schemas, reloads and interrupted commits."""

from __future__ import annotations

import pytest

from tapmart.cli import OK, main
from tapmart.plans.history import MONTHLY_RIDERSHIP, TRIP_HISTORY, TripHistory
from tests.builders import day
from tests.comparison import assert_rows_equal
from tests.faults import stopped_at_commit


def test_sources_are_conformed_and_overwritten_independently(warehouse, taps, tmp_path):
    march_taps = taps(
        {"pay_card_id": "A", "pay_card_sex": "P", "tap_in_time": "2023-03-31 23:59:59"}
    )
    april_taps = taps(
        {"pay_card_id": "A"},
        {"pay_card_id": "B", "corridor_id": "7"},
        {"tap_in_time": None},
    )
    # Synthetic test file; the last line is deliberately malformed.
    may_csv = tmp_path / "may.csv"
    may_csv.write_text(
        "payCardID,corridorID,tapInTime\nB,41,2023-05-01 00:00:00\nC,41,soon\n"
    )

    history = TripHistory(warehouse)
    history.load("04", taps({"corridor_id": "withdrawn"}))
    history.load(
        "03",
        march_taps.selectExpr("* EXCEPT (pay_card_birth_date)", "40 AS pay_card_age"),
    )
    with stopped_at_commit(TRIP_HISTORY):
        history.load("04", april_taps)
    assert_rows_equal(
        history.trips.read().select("source", "corridor_id"),
        [("03", "41"), ("04", "withdrawn")],
    )
    history.load("04", april_taps)
    assert main(["history", "05", str(may_csv), warehouse.path, "--csv"]) == OK

    assert_rows_equal(
        history.quarantine.read(),
        [("may.csv", "C,41,soon", "unreadable tap_in_time", "05")],
    )
    assert_rows_equal(
        warehouse.read(MONTHLY_RIDERSHIP),
        [
            (day("2023-03-01"), "41", 1, 1, 3500.0, 40.0, 1, 0, 1),
            (day("2023-04-01"), "41", 1, 1, 3500.0, 33.0, 1, 1, 0),
            (day("2023-04-01"), "7", 1, 1, 3500.0, 33.0, 1, 0, 1),
            (day("2023-05-01"), "41", 1, 0, None, None, 1, 0, 0),
            (None, "41", 1, 1, 3500.0, None, 1, None, None),
        ],
    )


@pytest.mark.parametrize("source", ["", "a/b", "a=b", "_hidden"])
def test_load_rejects_invalid_source_name(warehouse, taps, source):
    with pytest.raises(ValueError, match="named by letters"):
        TripHistory(warehouse).load(source, taps({}))
