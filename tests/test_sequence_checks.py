"""Tests that sequence and trend checks match pure Python implementations on data with duplicates and nulls."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import operator
import random
import statistics

import pytest

from tapmart.quality.anomalies import trend_outliers
from tapmart.quality.sequences import (
    missing_periods,
    order_breaks,
    range_conflicts,
    sequence_gaps,
)
from tests.builders import at, values
from tests.comparison import assert_rows_equal


@pytest.fixture(scope="module")
def records():
    rng = random.Random(8)
    numbers = [None, *[3] * 6, *range(0, 12), 20]
    return [
        (
            rng.choice(["hot", "hot", None, "b"]),
            rng.choice(numbers),
            rng.choice(numbers),
        )
        for _ in range(600)
    ]


@pytest.fixture
def rows(table, records, tight_limits):
    return table("g string, a int, b int", *records)


def sorted_groups(records: list[tuple]) -> list[list[tuple]]:
    """Return the (a, b) pairs of each group in ascending order, nulls last."""
    sorted_records = sorted(
        records,
        key=lambda row: [math.inf if value is None else value for value in row[1:]],
    )
    return [
        [row[1:] for row in sorted_records if row[0] == group_key]
        for group_key in {row[0] for row in records}
    ]


@pytest.mark.parametrize(
    "rising, strict, step", [(True, True, None), (False, False, None), (True, False, 1)]
)
def test_order_breaks(rows, records, rising, strict, step):
    deltas = [
        current - previous if rising else previous - current
        for group in sorted_groups(records)
        for (_, previous), (_, current) in itertools.pairwise(group)
        if None not in (previous, current)
    ]
    expected = sum(delta < strict or step not in (None, delta) for delta in deltas)
    violations_df = order_breaks(
        rows, "b", order_by="a", by="g", rising=rising, strict=strict, step=step
    )
    assert sum(values(violations_df, "occurrences")) == expected


def test_sequence_gaps(rows, records):
    sequences = [
        [a for a, _ in group if a is not None] for group in sorted_groups(records)
    ]
    expected = sum(
        current - previous != 1
        for sequence in sequences
        for previous, current in itertools.pairwise(sequence)
    )
    assert sum(values(sequence_gaps(rows, "a", by="g"), "occurrences")) == expected


@pytest.mark.parametrize(
    "gaps, fits",
    [("allowed", operator.le), ("not_allowed", operator.eq), ("required", operator.lt)],
)
def test_range_conflicts(rows, records, gaps, fits):
    expected = sum(
        None in (lower, upper)
        or lower > upper
        or (next_lower is not None and not fits(upper, next_lower))
        for group in sorted_groups(records)
        for (lower, upper), (next_lower, _) in itertools.pairwise(
            [*group, (None, None)]
        )
    )
    conflicts_df = range_conflicts(
        rows, "a", "b", by="g", gaps=gaps, zero_length_allowed=True
    )
    assert sum(values(conflicts_df, "occurrences")) == expected


@pytest.mark.parametrize("take_logs, take_diffs", [(True, False), (False, True)])
def test_hourly_trend_outliers_across_dst_gap(table, take_logs, take_diffs):
    rng = random.Random(9)
    hours = [at("2023-03-10") + dt.timedelta(hours=i) for i in range(72) if i % 11]
    totals = [
        rng.choice([None, -2.0, *(rng.uniform(1, 90) for _ in range(8))]) for _ in hours
    ]
    levels = [
        (math.log(total) if total > 0 else 0.0) if take_logs else total
        for total in (t or 0.0 for t in totals)
    ]
    series = [
        level - (levels[i - 2] if take_diffs and i >= 2 else 0)
        for i, level in enumerate(levels)
    ]
    expected = []
    for i, hour in enumerate(hours):
        if at("2023-03-11 06:00") <= hour < at("2023-03-12 12:00"):
            z_score = (
                series[i] - statistics.mean(series[i - 5 : i])
            ) / statistics.stdev(series[i - 5 : i])
            expected += [(hour, totals[i], series[i], z_score)] * (
                not -1 <= z_score <= 0.5
            )

    outliers_df = trend_outliers(
        table("t timestamp_ntz, v double", *zip(hours, totals)),
        "v",
        "t",
        unit="hour",
        lookback_periods=2,
        trend_periods=5,
        test_periods=30,
        lowest_sigma=-1,
        highest_sigma=0.5,
        take_logs=take_logs,
        take_diffs=take_diffs,
        as_of="2023-03-12 12:59",
    )
    assert expected
    assert_rows_equal(outliers_df, expected)


def test_missing_months_between_first_and_last_date(table):
    dates_df = table("d date", "2022-11-30", "2023-01-01", None, "2023-04-15")
    assert_rows_equal(
        missing_periods(dates_df, "d", "month"),
        [(at("2022-12-01"),), (at("2023-02-01"),), (at("2023-03-01"),)],
    )
