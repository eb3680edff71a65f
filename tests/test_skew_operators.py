"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tapmart.operators.distributions import quantiles
from tapmart.operators.lookup import lookup_join, measure_size_bytes
from tapmart.operators.ordered import (
    with_next,
    with_row_number,
    with_previous,
    with_running_total,
)
from tapmart.operators.ranking import (
    deduplicate,
    percentile_ranks,
    rank_distinct_values,
)
from tests.comparison import assert_rows_equal, get_physical_plan


@pytest.fixture
def skewed(table):
    """Return a DataFrame with about half its rows in one group and many ties and edge cases in the sort keys."""
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None, None, "", "é", "🚌", "z"]
    sort_keys = [None, math.nan, -math.inf, 0.0, -0.0, 1e300]
    timestamps = [
        None,
        "2023-03-12 02:30:00.000001",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59.999999",
    ]
    rows = [
        (
            n,
            rng.choice(groups),
            rng.choice(sort_keys),
            rng.choice(timestamps),
            rng.randint(-3, 9),
        )
        for n in range(900)
    ]
    return table("id bigint, g string, k double, t timestamp_ntz, w int", *rows)


def largest_task_share(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("by", [["g"], ["k"], ["g", "t"], []])
@pytest.mark.parametrize(
    "attach, function", [(with_previous, "lag"), (with_next, "lead")]
)
def test_lag_and_lead_match_native_window(skewed, tight_limits, by, attach, function):
    window = f"{'PARTITION BY ' + ', '.join(by) if by else ''} ORDER BY k NULLS LAST, t NULLS LAST, id"
    expected_df = skewed.selectExpr("id", f"{function}(struct(id, w)) OVER ({window})")
    actual_df = attach(skewed, by, ["k", "t", "id"], ["id", "w"])
    assert "_piece" in get_physical_plan(actual_df)
    assert_rows_equal(actual_df.drop("g", "k", "t", "w"), expected_df)


@pytest.mark.parametrize(
    "attach, function", [(with_previous, "lag"), (with_next, "lead")]
)
def test_lag_and_lead_handle_duplicate_rows(skewed, tight_limits, attach, function):
    df = skewed.select("w")
    assert_rows_equal(
        attach(df, (), "w", "w"),
        df.selectExpr("w", f"{function}(struct(w)) OVER (ORDER BY w)"),
    )


@pytest.mark.parametrize("by", [["g"], []])
def test_running_totals_match_native_window(skewed, tight_limits, by):
    partition_clause = "PARTITION BY g" if by else ""
    preceding_sum_expr = (
        f"sum(w) OVER ({partition_clause} ORDER BY k NULLS LAST, id) - w"
    )
    expected_df = skewed.selectExpr(
        "*", preceding_sum_expr, f"sum(w) OVER ({partition_clause})"
    )
    assert_rows_equal(with_running_total(skewed, by, ["k", "id"], "w"), expected_df)


def test_row_numbers_are_consecutive(skewed, tight_limits):
    assert_rows_equal(
        with_row_number(skewed.select("id"), "id"), [(n, n + 1) for n in range(900)]
    )


def test_with_previous_distributes_hot_key_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    df = spark.range(200_000).selectExpr("id", "if(id % 3 > 0, -1, id % 1000) AS card")
    assert (
        largest_task_share(
            with_previous(df, "card", "id", "id").selectExpr("previous.id")
        )
        < 0.3
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_native_join(skewed, table, tight_limits, how):
    lookup_df = table(
        "g string, name string",
        ("hot", "Hot"),
        ("", "Empty"),
        (None, "Null"),
        ("unused", "Unused"),
    )
    actual_df = lookup_join(skewed, lookup_df, "g", how)
    assert "Broadcast" not in get_physical_plan(actual_df)
    assert_rows_equal(actual_df, skewed.join(lookup_df, "g", how))


def test_salted_lookup_distributes_hot_key_across_tasks(spark, tight_limits, configure):
    configure({"spark.sql.adaptive.enabled": False})
    fact_df = spark.range(30_000).selectExpr(
        "id AS line", "if(id % 3 > 0, 7, id % 1000) AS id"
    )
    assert (
        largest_task_share(
            lookup_join(
                fact_df, spark.range(1000).selectExpr("id", "-id AS name"), "id"
            )
        )
        < 0.3
    )


def test_lookup_join_respects_broadcast_threshold(skewed, table, configure):
    lookup_df = table("g string, name string", ("hot", "x" * 5000))
    size_bytes = measure_size_bytes(lookup_df)
    assert size_bytes > 5000
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.tapmart.broadcastBytes": size_bytes,
        }
    )
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, lookup_df, "g"))
    configure({"spark.tapmart.broadcastBytes": size_bytes - 1})
    assert "BroadcastHashJoin" not in get_physical_plan(
        lookup_join(skewed, lookup_df, "g")
    )


def test_quantiles_of_continuous_values_match_numpy(table, tight_limits):
    rng = random.Random(5)
    groups = {
        "big": [rng.gauss(0, 50) for _ in range(700)],
        None: [4.0, 1.0],
        "lone": [3.0],
    }
    df = table(
        "g string, x double",
        ("void", None),
        ("big", None),
        *((g, x) for g in groups for x in groups[g]),
    )
    probabilities = {"lowest": 0, "third": 1 / 3, "median": 0.5, "highest": 1}
    expected = [
        (g, len(xs), *np.quantile(xs, list(probabilities.values())).tolist())
        for g, xs in groups.items()
    ]
    assert_rows_equal(
        quantiles(df, "x", probabilities, "g"),
        [*expected, ("void", 0, None, None, None, None)],
    )


def test_quantiles_of_empty_table_are_null(table):
    assert_rows_equal(quantiles(table("x int"), "x", {"median": 0.5}), [(0, None)])


def test_deduplicate_preserves_nulls_and_limits_groups_before_shuffle(table):
    df = table(
        "k int, version int, note string",
        (1, 1, "old"),
        (1, 2, None),
        (None, 1, "a"),
        (None, 5, "b"),
    )
    latest_df = deduplicate(df, "k", [desc("version")])
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    assert_rows_equal(latest_df, [(1, 2, None), (None, 5, "b")])


@pytest.mark.parametrize("measure", ["max(seen)", "max(string(seen))"])
@pytest.mark.parametrize("max_records", [None, 9])
def test_rank_distinct_values_by_timestamp_or_string_in_both_directions(
    table, measure, max_records
):
    timestamps = {
        "a": "2023-04-02",
        "b": "2023-04-09",
        "c": None,
        "d": "2023-04-02",
        None: "2023-04-02",
    }
    df = table("v string, seen timestamp_ntz", *timestamps.items())
    for descending, order in [
        (True, ["b", "a", "d", None, "c"]),
        (False, ["a", "d", None, "b", "c"]),
    ]:
        assert_rows_equal(
            rank_distinct_values(df, "v", measure, descending, max_records).drop(
                "measure"
            ),
            enumerate(order, 1),
        )


def test_rank_distinct_values_returns_default_for_missing_table(warehouse):
    assert_rows_equal(
        rank_distinct_values(warehouse.table("absent"), "v", default=["x"]),
        [(1, "x", 0)],
    )
    with pytest.raises(FileNotFoundError):
        rank_distinct_values(warehouse.table("absent"), "v")


def test_rank_distinct_values_options(table):
    df = table("v string, n int", ("b", 1), ("a", 1), (None, 9), ("c", 1), ("c", 1))
    assert_rows_equal(
        rank_distinct_values(df, "v"),
        [(1, "c", 2), (2, "a", 1), (3, "b", 1), (4, None, 1)],
    )
    assert_rows_equal(
        rank_distinct_values(df, "v", "sum(n)", max_records=2),
        [(1, None, 9), (2, "c", 2)],
    )
    assert_rows_equal(
        rank_distinct_values(df, "v", descending=False, max_records=1, default=["x"]),
        [(1, "a", 1)],
    )
    assert_rows_equal(
        rank_distinct_values(df.limit(0), "v", default=["x", "y"]).drop("measure"),
        [(1, "x"), (2, "y")],
    )


def test_percentile_rank_is_equal_for_ties_and_zero_for_single_value(table):
    assert_rows_equal(
        percentile_ranks(table("x int", 5, 5, 7, 9, 9), "x", "p"),
        [(5, 0.0), (7, 50.0), (9, 75.0)],
    )
    assert_rows_equal(percentile_ranks(table("x int", 5), "x", "p"), [(5, 0.0)])
