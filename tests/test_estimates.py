"""Compare approximate aggregates with exact results and evaluate trained models on held-out data."""

from __future__ import annotations

import bisect
import datetime as dt

import numpy as np
import pytest

from tapmart.models import exits, forecast, segments
from tapmart.models.staging import stage_transactions
from tapmart.models.trips import with_time_slot
from tapmart.queries import analytics
from tapmart.queries.layers import staged_trips
from tests.builders import at, day
from tests.comparison import assert_rows_equal, connect_duckdb


@pytest.fixture(params=["tiny_dir", "small_dir", "medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_trips(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            f"WITH trips AS (FROM taps WHERE corridor_id IS NOT NULL) {sql}"
        ).fetchall()


def test_approx_unique_riders_within_five_percent(spark, data_dir):
    exact_rows = query_trips(
        data_dir,
        "SELECT corridor_id, tap_in_time::DATE AS d, count(*), count(DISTINCT pay_card_id) FROM trips"
        " WHERE tap_in_time IS NOT NULL GROUP BY CUBE (corridor_id, d) HAVING count(*) > 0",
    )
    approx_rows = analytics.approx_unique_riders(spark, data_dir).collect()
    approx_by_key = {(row.corridor_id, row.trip_date): row for row in approx_rows}
    levels = {
        (True, True): "corridor_day",
        (True, False): "corridor",
        (False, True): "day",
        (False, False): "all",
    }
    assert len(approx_rows) == len(exact_rows)
    for corridor, date, trip_count, rider_count in exact_rows:
        row = approx_by_key[corridor, date]
        assert (row.level_name, row.trip_count) == (
            levels[corridor is not None, date is not None],
            trip_count,
        )
        assert abs(row.approx_riders - rider_count) <= 0.05 * rider_count


def test_approx_duration_quantiles_within_one_percent_rank_error(spark, data_dir):
    exact_rows = query_trips(
        data_dir,
        "SELECT corridor_id, list_sort(list(m)) FROM (SELECT corridor_id, date_diff('minute',"
        " date_trunc('minute', tap_in_time), date_trunc('minute', tap_out_time)) AS m FROM trips"
        " WHERE tap_out_stops IS NOT NULL AND m IS NOT NULL) GROUP BY ROLLUP (corridor_id) HAVING count(*) > 0",
    )
    approx_by_key = {
        row[0]: row[1:]
        for row in analytics.approx_duration_quantiles(spark, data_dir).collect()
    }
    assert len(approx_by_key) == len(exact_rows)
    for corridor, durations in exact_rows:
        count, *estimates = approx_by_key[corridor]
        assert count == len(durations) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower = bisect.bisect_left(durations, estimate)
            upper = bisect.bisect_right(durations, estimate)
            assert (
                lower < upper
                and lower <= (quantile + 0.01) * count + 1
                and upper >= (quantile - 0.01) * count - 1
            )


def test_forecast_beats_corridor_mean_baseline(spark, data_dir):
    train_filter = "tap_in_time >= '2023-04-01' AND tap_in_time < '2023-04-24'"
    train_counts = dict(
        query_trips(
            data_dir,
            f"SELECT corridor_id, count(*) FROM trips WHERE {train_filter} GROUP BY ALL",
        )
    )
    hourly = query_trips(
        data_dir,
        "SELECT corridor_id, date_trunc('hour', tap_in_time), count(*) FROM trips GROUP BY ALL",
    )
    actual = {(corridor, hour): trip_count for corridor, hour, trip_count in hourly}
    hours = [at("2023-04-24") + dt.timedelta(hours=n) for n in range(168)]

    rows = analytics.demand_forecast(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (c, h, actual.get((c, h), 0)) for c in train_counts for h in hours
    )
    assert all(0 <= row.predicted_trips < np.inf for row in rows)
    if (train_size := sum(train_counts.values())) >= 5000:
        model_error = np.linalg.norm(
            [row.actual_trips - row.predicted_trips for row in rows]
        )
        baseline_error = np.linalg.norm(
            [row.actual_trips - train_counts[row.corridor_id] / 552 for row in rows]
        )
        assert model_error <= (0.75 if train_size >= 50_000 else 0.95) * baseline_error


def test_forecast_has_no_leakage_from_forecast_week(spark, tiny_dir):
    trips = staged_trips(spark, tiny_dir)
    with_future, without_future = (
        forecast.forecast_demand(df, day("2023-04-01"), day("2023-04-24")).drop(
            "actual_trips"
        )
        for df in (trips, trips.filter("tap_in_time < TIMESTAMP_NTZ '2023-04-24'"))
    )
    assert_rows_equal(with_future, without_future)


def test_exit_predictions_beat_corridor_mode_baseline(spark, data_dir):
    train_filter = "(tap_out_stops IS NOT NULL AND tap_in_time < '2023-04-24')"
    train_counts = query_trips(
        data_dir,
        f"SELECT corridor_id, tap_out_stops, count(*) FROM trips WHERE {train_filter}"
        " GROUP BY ALL ORDER BY count(*), tap_out_stops DESC",
    )
    held_out = query_trips(
        data_dir,
        f"SELECT line_no, corridor_id, tap_out_stops FROM trips WHERE {train_filter} IS NOT true",
    )
    baseline = {row[0]: row[1] for row in train_counts}
    known_exits = {row[:2] for row in train_counts}

    rows = analytics.exit_stop_estimate(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(held_out)
    for _, corridor, _, predicted in rows:
        assert (
            (corridor, predicted) in known_exits
            if corridor in baseline
            else predicted is None
        )
    if sum(count for _, _, count in train_counts) >= 5000:
        labelled = [row for row in rows if row.actual_stop_id is not None]
        accuracy = np.mean(
            [row.predicted_stop_id == row.actual_stop_id for row in labelled]
        )
        assert (
            accuracy
            >= np.mean(
                [
                    baseline.get(row.corridor_id) == row.actual_stop_id
                    for row in labelled
                ]
            )
            + 0.3
        )


def test_exit_prediction_for_shared_card_depends_on_boarding_stop(taps):
    history = stage_transactions(
        taps(*({"tap_in_stops_name": name, "tap_out_stops": name} for name in "AABC"))
    )
    predicted = exits.with_predicted_exit(history, exits.fit_exit_model(history))
    assert_rows_equal(
        predicted.select("line_no", "predicted_stop_id"), enumerate("AABC", 1)
    )


def test_exit_prediction_falls_back_from_card_to_stop_to_corridor(taps, table):
    history = taps(
        {"pay_card_id": "own", "tap_out_stops": "HABIT"},
        *[{"pay_card_id": "other", "tap_out_stops": "USUAL"}] * 2,
        *[
            {
                "pay_card_id": "other",
                "tap_in_stops_name": "Depot",
                "tap_out_stops": "COMMON",
            }
        ]
        * 3,
    )
    boardings = table(
        "corridor_id string, direction int, card_id string, tap_in_stop_name string, expected string",
        ("41", 0, "own", "North Gate", "HABIT"),
        ("41", 0, "new", "North Gate", "USUAL"),
        ("41", None, None, None, "COMMON"),
        ("99", 0, "own", "North Gate", None),
    )
    predicted = exits.with_predicted_exit(
        boardings, exits.fit_exit_model(stage_transactions(history))
    )
    assert_rows_equal(predicted.drop("expected"), boardings)


def test_segments_are_compact_and_assign_stops_to_nearest_centroid(spark, data_dir):
    counts: dict[str, np.ndarray] = {}
    hourly = query_trips(
        data_dir,
        "SELECT tap_in_stops, hour(tap_in_time), count(*) FROM trips GROUP BY ALL",
    )
    for stop, hour, trip_count in hourly:
        if stop is not None and hour is not None:
            counts.setdefault(stop, np.zeros(24))[hour] = trip_count

    rows = analytics.stop_demand_segments(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (stop, n.sum()) for stop, n in counts.items() if n.sum() >= 10
    )
    if not rows:
        return
    profiles = np.array([counts[row.stop_id] / row.boardings for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [
            profiles[labels == segment].mean(axis=0)
            for segment in range(labels.max() + 1)
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.centre_distance for row in rows] == pytest.approx(assigned_distances)
    if len(rows) >= 100:
        assert set(labels) == {0, 1, 2, 3}
        assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
        assert (assigned_distances**2).sum() <= 0.8 * (
            (profiles - profiles.mean(axis=0)) ** 2
        ).sum()


def test_stops_with_identical_profiles_form_one_segment(taps):
    trips = with_time_slot(
        stage_transactions(taps({"tap_in_stops": "A"}, {"tap_in_stops": "B"}))
    )
    assert_rows_equal(
        segments.demand_segments(trips, min_boardings=1),
        [("A", 1, 0, 0.0), ("B", 1, 0, 0.0)],
    )
