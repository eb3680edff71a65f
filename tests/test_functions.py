"""Test column functions against hand-computed values and Python reference calculations."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import weekofyear

from tapmart.functions import dates, timestamps
from tapmart.functions.expressions import literal, quoted
from tapmart.functions.geo import haversine, haversine_distance
from tapmart.functions.numeric import (
    equal_width_band,
    round_half_away,
    safe_add,
    safe_divide,
    safe_subtract,
    sample_stdev_sql,
)
from tapmart.functions.text import surrogate_key, url_host, url_parameter, url_path
from tests.builders import at, day, values


@pytest.mark.parametrize(
    "value",
    [
        None,
        True,
        -(2**63),
        0.1,
        1e-300,
        -math.inf,
        Decimal("12.50"),
        "it's a \\ back\\'slash\n%_ ${env:HOME} 🚌",
        day("2024-02-29"),
        at("2023-03-12 02:30:00.000001"),
    ],
)
def test_literals_round_trip_through_sql(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value


def test_quoted_identifiers_round_trip_through_sql(spark):
    assert spark.range(1).selectExpr(f"id AS {quoted('a.b `c` select')}").columns == [
        "a.b `c` select"
    ]


def test_rounds_scaled_value_half_away_from_zero(table):
    numbers = [n / 2000 for n in range(-4000, 4000)] + [
        0.0049999999999999994,
        45035996273704.97,
    ]
    expected = [
        float(Decimal(number * 100).quantize(Decimal(1), ROUND_HALF_UP)) / 100
        for number in numbers
    ]
    assert values(table("x double", *numbers), round_half_away("x", 2)) == expected


def test_rounding_preserves_null_very_large_and_non_finite_values(table):
    rounded = values(
        table("x double", None, 1.7e308, -math.inf, math.nan), round_half_away("x", 2)
    )
    assert rounded[:3] == [None, 1.7e308, -math.inf] and math.isnan(rounded[3])


def test_null_safe_arithmetic(table):
    df = table(
        "a int, b int, c int",
        (7, None, 2),
        (None, None, 5),
        (None, None, None),
        (9, 0, 3),
    )
    assert values(df, safe_add("a", "b", "c")) == [9, 5, 0, 12]
    assert values(df, safe_subtract("a", "b", "c")) == [5, -5, 0, 6]
    assert values(df, safe_divide("a", "b")) == [None] * 4
    assert values(df, safe_divide("a", "c")) == [3.5, None, None, 3.0]


def test_equal_width_bands_are_left_closed_and_start_at_lower_bound(table):
    df = table("x double", -50.0, 1.0, 4.99, 5.0, 9.0, 70.0, None)
    assert values(df, equal_width_band("x", 1, 9, 2)) == [0, 1, 1, 2, 3, 3, None]


def test_stdev_of_constant_column_is_zero_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).selectExpr("0.1D AS x")
    assert df.selectExpr(sample_stdev_sql("x")).first()[0] == 0
    assert df.limit(1).selectExpr(sample_stdev_sql("x")).first()[0] is None


def test_great_circle_distances(table):
    df = table(
        "a double, b double, c double, d double",
        (-6.0, 106.0, -7.0, 106.0),
        (0.0, 179.5, 0.0, -179.5),
        (30.0, 0.0, -30.0, 180.0),
        (1.0, None, 2.0, 3.0),
    )
    arcs = [math.pi / 180, math.pi / 180, math.pi]
    for distance, radius in [
        (haversine(*"abcd"), 6371),
        (haversine_distance(*"abcd"), 3961),
        (haversine_distance(*"abcd", unit="km"), 3961 * 1.60934),
    ]:
        assert values(df, distance) == [
            *(pytest.approx(arc * radius) for arc in arcs),
            None,
        ]
    with pytest.raises(ValueError):
        haversine_distance(*"abcd", unit="furlong")


def test_surrogate_key_distinguishes_null_from_empty_string(table):
    df = table("a string, b string, c int", ("é", None, 3), ("é", "", 3))
    null_hash, empty_hash = (
        hashlib.md5(text.encode()).hexdigest() for text in ("é-?-3", "é--3")
    )
    assert values(df, surrogate_key("a", "b", "c", null_marker="?")) == [
        null_hash,
        empty_hash,
    ]
    assert values(df, surrogate_key("a", "b", "c", null_marker="")) == [
        empty_hash,
        empty_hash,
    ]


@pytest.mark.parametrize(
    "url, parts",
    [
        ("https://a.example/x/y/?id=7&b=2", ("a.example", "x/y/", "7")),
        ("a.example", ("a.example", "a.example", None)),
        ("http://a.example?uid=3#top", ("a.example", "", "3#top")),
        (
            "android-app://app.example/start?id=",
            ("app.example", "/app.example/start", None),
        ),
        (None, (None, None, None)),
    ],
)
def test_url_parts(table, url, parts):
    assert (
        table("u string", url)
        .select(url_host("u"), url_path("u"), url_parameter("u", "id"))
        .first()
        == parts
    )


@pytest.mark.parametrize(
    "unit, start",
    [
        ("second", "2023-03-12 02:30:15"),
        ("minute", "2023-03-12 02:30"),
        ("hour", "2023-03-12 02:00"),
        ("day", "2023-03-12"),
        ("week", "2023-03-06"),
        ("month", "2023-03-01"),
        ("quarter", "2023-01-01"),
        ("year", "2023-01-01"),
    ],
)
def test_truncates_timestamp_in_session_time_zone_dst_gap(table, unit, start):
    assert values(
        table("t timestamp_ntz", "2023-03-12 02:30:15.7"),
        timestamps.truncate("t", unit),
    ) == [at(start)]


@pytest.mark.parametrize(
    "start, end, unit, expected",
    [
        ("2023-04-01 10:00:50", "2023-04-01 10:01:10", "minute", 1),
        ("2023-04-01 10:01:59", "2023-04-01 10:01:00", "minute", 0),
        ("1970-01-01 00:00:00", "1969-12-31 23:59:59.5", "minute", -1),
        ("2023-03-12 01:59:00", "2023-03-12 03:00:00", "hour", 2),
        ("2023-04-02 23:00:00", "2023-04-03 01:00:00", "day", 1),
        ("2023-04-02", "2023-04-03", "week", 0),
        ("2023-04-20", "2023-04-03", "week", -2),
        ("2023-01-31", "2023-02-01", "month", 1),
        ("1969-09-30", "1970-04-01", "quarter", 3),
        ("2022-12-31", "2023-01-01", "year", 1),
    ],
)
def test_periods_between_counts_boundaries(table, start, end, unit, expected):
    df = table("a timestamp_ntz, b timestamp_ntz", (start, end), (start, None))
    assert values(df, timestamps.periods_between("a", "b", unit)) == [expected, None]


def test_epoch_and_time_zone_conversion(table):
    df = table("s bigint", 1_678_615_199, 1_678_615_200, -1)
    utc = timestamps.from_epoch_seconds("s")
    assert values(df, timestamps.to_epoch_seconds(utc)) == values(df, "s")
    assert values(df, timestamps.convert_zone(utc, "America/Los_Angeles")) == [
        at("2023-03-12 01:59:59"),
        at("2023-03-12 03:00:00"),
        at("1969-12-31 15:59:59"),
    ]


def test_noon_rounds_to_the_next_midnight(table):
    df = table("t timestamp_ntz", "2023-04-30 11:59:59.999999", "2023-04-30 12:00")
    assert values(df, timestamps.nearest_midnight("t")) == [
        at("2023-04-30"),
        at("2023-05-01"),
    ]


def test_wall_time_uses_requested_time_zone(spark):
    time_columns = (
        timestamps.wall_time(zone="Asia/Tokyo"),
        timestamps.wall_time(),
        timestamps.today(),
    )
    tokyo_now, utc_now, today = spark.range(1).select(*time_columns).first()
    assert abs(tokyo_now - utc_now - dt.timedelta(hours=9)) < dt.timedelta(minutes=1)
    assert (today - utc_now.date()).days in (0, 1)


def test_truncate_rejects_unknown_unit(spark):
    with pytest.raises(ValueError, match="fortnight"):
        timestamps.truncate("t", "fortnight")


def test_week_and_month_offsets_cross_year_boundary(table):
    new_year = table("d date", "2021-01-01")
    assert new_year.select(
        dates.weeks_away("d", -1),
        dates.weeks_away("d", 1),
        dates.months_away("d", -1),
        dates.week_start("d", first_day=7),
        dates.week_of_year("d"),
        weekofyear("d"),
        dates.day_name("d"),
        dates.month_name(dates.months_away("d", 1), short=False),
    ).first() == (
        day("2020-12-21"),
        day("2021-01-04"),
        day("2020-12-01"),
        day("2020-12-26"),
        1,
        53,
        "Fri",
        "February",
    )
