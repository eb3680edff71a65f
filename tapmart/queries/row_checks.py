"""Row-level, value and key checks on the raw taps."""

from __future__ import annotations

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tapmart.models.staging import CARD_BANKS, CARD_SEXES
from tapmart.operators.union import union_all, union_with_label
from tapmart.quality import keys, text, values
from tapmart.quality.rules import RowRule, list_violations, count_violations_by_value
from tapmart.quality.suite import load_suite, run_suite, referenced_tables
from tapmart.quality.suite_table import run_suite_table
from tapmart.queries.layers import raw_taps
from tapmart.sources.inputs import read_as_found, read_files, read_table, table_path
from tapmart.sources.schemas import SUITE_CHECKS

EXPORT_SUITE = Path(__file__).with_name("export_suite.toml")


def check_row_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taps with a null card, an exit time but no exit stop, or an out-of-range fare, birth year or trip length."""
    rules = {
        "card_missing": values.not_null("pay_card_id"),
        "stray_exit_time": values.is_null("tap_out_time").only_where(
            "tap_out_stops IS NULL"
        ),
        "fare_range": values.in_range("pay_amount", 0, 20_000),
        "birth_range": values.in_range("pay_card_birth_date", 1920, 2020, strict=True),
        "hops_range": values.in_range("stop_end_seq - stop_start_seq", 1, 30),
    }
    return list_violations(
        raw_taps(spark, data_dir), rules, "line_no", observed_as="observed"
    )


def check_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taps that violate cross-column consistency rules."""
    allowed_pairs = [(sex, direction) for sex in CARD_SEXES for direction in (0, 1)]
    rules = {
        "exit_after_entry": values.greater_than("tap_out_time", "tap_in_time"),
        "sequence_forward": values.greater_than(
            "stop_end_seq", "stop_start_seq", or_equal=True
        ),
        "same_day": values.columns_equal("date(tap_in_time)", "date(tap_out_time)"),
        "loaded_in_time": RowRule(
            "loaded_at >= tap_in_time AND loaded_at <= tap_in_time + INTERVAL 24 HOURS"
        ),
        "allowed_pair": values.pair_in_set("pay_card_sex", "direction", allowed_pairs),
        "stops_differ": values.distinct_within_row(["tap_in_stops", "tap_out_stops"]),
    }
    return list_violations(raw_taps(spark, data_dir), rules, ["line_no", "trans_id"])


def check_value_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count taps for each unknown or forbidden bank, sex and stop name."""
    rules = {
        "bank_accepted": values.in_set(
            "lower(pay_card_bank)", CARD_BANKS, null_passes=True
        ),
        "bank_forbidden": values.not_in_set(
            "lower(pay_card_bank)", ["test", "unknown"]
        ),
        "sex_in_set": values.in_set("pay_card_sex", CARD_SEXES),
        "name_not_in_set": values.not_in_set(
            "tap_in_stops_name", ["N/A", "UNKNOWN 99"]
        ),
    }
    return count_violations_by_value(raw_taps(spark, data_dir), rules)


def check_distinct_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare distinct banks and corridors with the expected sets and report unexpected or missing values."""
    taps = raw_taps(spark, data_dir)
    corridors = read_table(spark, data_dir, "corridors")
    differences = {
        "bank": keys.set_differences(
            taps, "lower(pay_card_bank)", [*CARD_BANKS, "voucher"]
        ),
        "corridor": keys.set_differences(
            taps, "corridor_id", corridors.select("corridor_id")
        ),
    }
    return union_with_label("check_name", differences)


def check_text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taps with blank strings, or with a stop name or card ID of invalid length."""
    rules = {
        "name_blank": text.not_blank("pay_card_name"),
        "stop_empty": text.not_blank("tap_in_stops", trim=False),
        "stop_name_length": text.length_in_range("tap_in_stops_name", 4, 60),
        "card_length": text.length_equals("pay_card_id", 16),
    }
    return list_violations(
        raw_taps(spark, data_dir), rules, "line_no", observed_as="text_length"
    )


def check_like_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taps with malformed codes, test cards or placeholder names using SQL LIKE patterns."""
    rules = {
        "stop_form": text.like("tap_in_stops", "K_____"),
        "test_card": text.not_like("pay_card_name", "TEST %"),
        "corridor_any": text.like(
            "corridor_id", ["4%", "5%", "6%", "7%", "8%", "Q__", "ZX.%"]
        ),
        "route_all": text.like("corridor_name", ["% - %", "_% _%"], match_on="all"),
        "entry_placeholder": text.not_like("tap_in_stops_name", ["UNKNOWN%", "%99"]),
        "exit_placeholder": text.not_like(
            "tap_out_stops_name", ["N/A", "UNKNOWN%", "% "], match_on="all"
        ),
    }
    return list_violations(
        raw_taps(spark, data_dir), rules, "line_no", observed_as="checked_value"
    )


def check_regex_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find taps with malformed IDs, test cards or notices in stop names using regular expressions."""
    rules = {
        "transaction_form": text.regex("trans_id", "^[A-Z0-9]{12}$"),
        "test_card": text.not_regex("pay_card_name", "^test ", flags="i"),
        "corridor_any": text.regex(
            "corridor_id", ["^[0-9]+[A-Z]?$", "^[A-Z]+[.]?[0-9]+$"]
        ),
        "card_all": text.regex("pay_card_id", ["^[0-9]{16}$", "[1-9]"], match_on="all"),
        "entry_notice": text.not_regex("tap_in_stops_name", ["[0-9]", "notice"]),
        "exit_odd": text.not_regex(
            "tap_out_stops_name", ["[0-9]", " $"], match_on="all"
        ),
    }
    return list_violations(
        raw_taps(spark, data_dir), rules, "line_no", observed_as="checked_value"
    )


def check_consistent_casing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find banks, corridor names and stop names with inconsistent casing."""
    return text.inconsistent_casing(
        raw_taps(spark, data_dir),
        ["pay_card_bank", "corridor_name", "tap_in_stops_name"],
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and cards with multiple tap-ins at the same timestamp."""
    taps = raw_taps(spark, data_dir)
    transaction_duplicates = {
        "transaction": keys.duplicate_keys(taps, "trans_id"),
        "transaction_card": keys.duplicate_keys(
            taps, ["trans_id", "pay_card_id"], skip="nothing"
        ),
    }
    # The non-null variant reports a subset of the same keys, so both checks share one aggregation.
    keys_not_null = "pay_card_id IS NOT NULL AND tap_in_time IS NOT NULL"
    card_time_duplicates = keys.duplicate_keys(
        taps, ["pay_card_id", "tap_in_time"]
    ).selectExpr(
        "*",
        f"explode(if({keys_not_null}, array('card_time', 'card_time_filled'), array('card_time'))) AS check_name",
    )
    duplicates = union_all(
        [union_with_label("check_name", transaction_duplicates), card_time_duplicates]
    )
    return duplicates.select(
        "check_name", "trans_id", "pay_card_id", "tap_in_time", "n_records"
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys: unknown stops and corridors, and corrections to transactions not in the export."""
    table_names = ("taps", "taps_feed", "stops", "corridors")
    taps, feed, stops, corridors = (
        read_table(spark, data_dir, name) for name in table_names
    )
    trips = taps.filter("corridor_id IS NOT NULL")
    geocoded_stops = stops.filter("lat IS NOT NULL AND lon IS NOT NULL")
    orphans = {
        "boarding_stop": keys.orphan_keys(
            trips, geocoded_stops, "tap_in_stops", "stop_id"
        ),
        "exit_stop": keys.orphan_keys(taps, stops, "tap_out_stops", "stop_id"),
        "corridor": keys.orphan_keys(taps, corridors, "corridor_id"),
        "corrected_transaction": keys.orphan_keys(
            feed.filter("revision > 1"), taps, "trans_id"
        ),
    }
    return union_with_label("check_name", orphans)


def check_most_common_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each column has an expected value at the given frequency rank."""
    expectations = {
        "pay_card_bank": (["dki", "bni"], 2),
        "pay_card_sex": (CARD_SEXES, 3),
        "corridor_id": (["41"], 1),
        "pay_card_id": (["0000000000000000"], 1),
    }
    taps = raw_taps(spark, data_dir)
    ranks = {
        column: keys.value_at_rank(taps, column, *expected)
        for column, expected in expectations.items()
    }
    return union_with_label("column_name", ranks)


def declared_check_suite(
    spark: SparkSession, data_dir: str, suite: str | Path = EXPORT_SUITE
) -> DataFrame:
    """Run a suite file against the tables it references in ``data_dir``. Defaults to the monthly export suite."""
    checks = load_suite(suite)
    return run_suite(
        {
            name: read_as_found(spark, data_dir, name)
            for name in referenced_tables(checks)
        },
        checks,
    )


def stored_check_suite(
    spark: SparkSession, data_dir: str, suite: str | None = None
) -> DataFrame:
    """Run a manually maintained table of checks (default: ``suite_checks``), also reporting invalid definitions."""
    checks_df = read_files(
        spark, suite or table_path(data_dir, "suite_checks"), fields=SUITE_CHECKS
    )
    return run_suite_table(checks_df, partial(read_as_found, spark, data_dir))
