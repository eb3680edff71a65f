"""Generic transformations applied to the tap and web page tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tapmart.functions.text import surrogate_key, url_host, url_parameter, url_path
from tapmart.models.staging import CARD_BANKS
from tapmart.operators.columns import empty_strings_to_null, select_except
from tapmart.operators.ranking import deduplicate, rank_distinct_values
from tapmart.operators.reshape import PivotSpec, pivot, unpivot
from tapmart.operators.union import union_tables
from tapmart.queries.layers import raw_taps, staged_trips
from tapmart.sources.discovery import find_tables
from tapmart.sources.inputs import publish_view, read_as_found, read_table


def shards_union_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union trips from all tap tables except the mirror, dropping cardholder names and adding the source table."""
    table_names = ("taps", "taps_feed", "taps_mirror", "taps_prior")
    for name in table_names:
        publish_view(read_as_found(spark, data_dir, name), name)
    return union_tables(
        find_tables(spark, "TAPS%", exclude="%MIRROR", among=table_names),
        exclude="pay_card_name",
        type_overrides={"revision": "bigint"},
        where="corridor_id IS NOT NULL",
    )


def blank_to_null_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare taps for export: drop cardholder name and load time, prefix columns and set empty strings to null."""
    taps = read_as_found(spark, data_dir, "taps")
    return empty_strings_to_null(
        select_except(taps, ["PAY_CARD_NAME", "Loaded_At"], prefix="raw_")
    )


def column_values_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the boarding stops of paid taps by descending frequency."""
    ranked = rank_distinct_values(
        raw_taps(spark, data_dir).filter("pay_amount > 0"), "tap_in_stops"
    )
    return ranked.toDF("position", "stop_id", "row_count")


def pivot_bank_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each corridor's trip count and revenue by card issuer."""
    return pivot(
        staged_trips(spark, data_dir),
        "corridor_id",
        PivotSpec("card_bank", CARD_BANKS, prefix="trips_"),
        PivotSpec(
            "card_bank", CARD_BANKS, then="coalesce(pay_amount, 0)", prefix="revenue_"
        ),
    )


def unpivot_tap_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot six card, corridor and stop columns to long format so they can be profiled together."""
    id_cols = ["line_no", "trans_id"]
    fields = [
        "pay_card_bank",
        "pay_card_sex",
        "pay_card_birth_date",
        "corridor_id",
        "tap_in_stops",
        "tap_out_stops",
    ]
    return unpivot(
        raw_taps(spark, data_dir).select(*id_cols, *fields),
        id_cols,
        value_name="field_value",
    )


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate taps by transaction ID, keeping the most recently loaded record."""
    return deduplicate(
        raw_taps(spark, data_dir), "trans_id", [desc("loaded_at"), desc("line_no")]
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate surrogate keys from card, corridor, stop, date and birth year, with and without a null marker."""
    key_cols = (
        "pay_card_id",
        "corridor_id",
        "tap_in_stops",
        col("tap_in_time").cast("date"),
        "pay_card_birth_date",
    )
    return raw_taps(spark, data_dir).select(
        "line_no",
        surrogate_key(*key_cols).alias("surrogate_key"),
        surrogate_key(*key_cols, null_marker="").alias("key_null_as_empty"),
    )


def url_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the host, path and ``utm_source`` parameter from each page URL."""
    return read_table(spark, data_dir, "pages").select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_parameter("url", "utm_source").alias("utm_source"),
    )
