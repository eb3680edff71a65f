"""Tests for column selection, pivoting, table unions and table discovery."""

from __future__ import annotations

import pytest

from tapmart.operators.columns import empty_strings_to_null, select_except
from tapmart.operators.distributions import histogram
from tapmart.operators.reshape import PivotSpec, pivot, unpivot
from tapmart.operators.union import union_tables
from tapmart.sources.discovery import find_tables, find_tables_by_prefix
from tests.comparison import assert_rows_equal


def test_select_except_excludes_and_renames_columns(table):
    df = table("Id int, fare.eur int, secret string", (1, 2, "x"))
    assert select_except(df, "SECRET", prefix="a_", suffix="_z").columns == [
        "a_Id_z",
        "a_fare.eur_z",
    ]
    with pytest.raises(ValueError):
        select_except(df, df.columns)


def test_only_empty_strings_become_null(table):
    df = table("a string, b string, n int", ("", "", 0), (" ", None, 1))
    assert_rows_equal(empty_strings_to_null(df), [(None, None, 0), (" ", None, 1)])
    assert_rows_equal(
        empty_strings_to_null(df, ["a", "n"]), [(None, "", 0), (" ", None, 1)]
    )


def test_pivot_options(table):
    df = table(
        "line string, kind string, card int, fare int",
        ("A", "Day-Pass", 1, 10),
        ("A", "Day-Pass", 1, 30),
        ("A", "kid's", 2, 5),
        ("B", None, 3, 30),
    )
    pivoted_df = pivot(
        df,
        "line",
        PivotSpec("kind", ["Day-Pass", "kid's"], plain_names=True),
        PivotSpec("fare", [10], comparison=">=", suffix=" or more", plain_names=True),
        PivotSpec(
            "kind",
            ["Day-Pass"],
            aggregate="count",
            distinct=True,
            then="card",
            otherwise="NULL",
            prefix="cards ",
        ),
    )
    assert pivoted_df.columns == [
        "line",
        "day_pass",
        "kids",
        "_10_or_more",
        "cards Day-Pass",
    ]
    assert_rows_equal(pivoted_df, [("A", 2, 1, 2, 1), ("B", 0, 0, 1, 0)])


def test_unpivot_keeps_nulls_and_drops_removed_columns(table):
    unpivoted_df = unpivot(
        table("id int, a int, b date, junk string", (1, None, "2023-04-01", "x")),
        "id",
        remove="JUNK",
    )
    assert_rows_equal(unpivoted_df, [(1, "a", None), (1, "b", "2023-04-01")])


def test_histogram_includes_upper_bound_and_empty_bins(table):
    df = table("x double", -0.1, 0.0, 24.99, 25.0, 100.0, 100.1, None)
    expected = [
        (1, 0.0, 25.0, 2),
        (2, 25.0, 50.0, 1),
        (3, 50.0, 75.0, 0),
        (4, 75.0, 100.0, 1),
    ]
    assert_rows_equal(histogram(df, "x", 0, 100, 4, "n"), expected)


@pytest.fixture
def shards(table):
    return {
        "march": table(
            "id int, code string, note string", (1, "x", "a"), (2, "y", "b")
        ),
        "april": table("CODE int, extra double, id bigint", (7, 0.5, 3)),
    }


def test_union_tables_uses_column_types_from_first_table(shards):
    union_df = union_tables(shards, where="id > 1")
    assert union_df.dtypes[:3] == [
        ("source_table", "string"),
        ("id", "int"),
        ("code", "string"),
    ]
    assert_rows_equal(
        union_df, [("march", 2, "y", "b", None), ("april", 3, "7", None, 0.5)]
    )


def test_union_tables_options(shards):
    ids_df = union_tables(
        shards, include="ID", type_overrides={"Id": "string"}, source_column=None
    )
    assert_rows_equal(ids_df, [("1",), ("2",), ("3",)])
    assert union_tables(shards, exclude=["NOTE", "code"]).columns == [
        "source_table",
        "id",
        "extra",
    ]
    with pytest.raises(ValueError):
        union_tables(shards, include="id", exclude="code")


def test_find_tables_by_pattern_and_prefix(spark):
    for name in ("shard_b", "Shard_a", "shard_copy", "other_shard"):
        spark.range(1).createOrReplaceTempView(name)
    for schema in ("depot_north", "depot_south", "office"):
        spark.sql(f"CREATE SCHEMA {schema}")
        spark.sql(f"CREATE VIEW {schema}.shard_1 AS SELECT '{schema}' AS origin")

    assert list(find_tables(spark, "SHARD%", exclude="%COPY")) == ["shard_a", "shard_b"]
    assert list(find_tables(spark, "%shard%", among=["other_shard"])) == ["other_shard"]
    depot_tables = find_tables_by_prefix(spark, "shard", schema="DEPOT%")
    assert_rows_equal(
        union_tables(depot_tables),
        [
            ("depot_north.shard_1", "depot_north"),
            ("depot_south.shard_1", "depot_south"),
        ],
    )
