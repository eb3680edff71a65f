"""Staging models that standardize the column names and types of raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Lower-case codes of the card issuers that the network accepts.
CARD_BANKS = ("dki", "emoney", "brizzi", "bni", "online", "flazz")
CARD_SEXES = ("F", "M")

# Reference year for calculating ages.
REPORTING_YEAR = 2023


def stage_transactions(
    taps: DataFrame, year: int = REPORTING_YEAR, keep: tuple[str, ...] = ("line_no",)
) -> DataFrame:
    """Return one row per trip. Only taps with a null corridor are dropped, and strings are not trimmed.

    The card holder's name is excluded. Any ``keep`` columns present in the input come first, unchanged.
    """
    return taps.filter("corridor_id IS NOT NULL").selectExpr(
        *(name for name in keep if name in taps.columns),
        "trans_id AS transaction_id",
        "pay_card_id AS card_id",
        "lower(pay_card_bank) AS card_bank",
        "pay_card_sex AS card_sex",
        "pay_card_birth_date AS birth_year",
        f"try_subtract({year}, pay_card_birth_date) AS age_years",
        "corridor_id",
        "corridor_name",
        f"{_round_to_int_sql('direction')} AS direction",
        *_tap_side_exprs("tap_in", sequence="stop_start_seq"),
        *_tap_side_exprs("tap_out", sequence="stop_end_seq"),
        "pay_amount",
        "tap_out_stops IS NOT NULL AS has_tap_out",
    )


def _tap_side_exprs(side: str, sequence: str) -> list[str]:
    return [
        f"{side}_stops AS {side}_stop_id",
        f"{side}_stops_name AS {side}_stop_name",
        f"{side}_stops_lat AS {side}_lat",
        f"{side}_stops_lon AS {side}_lon",
        f"{_round_to_int_sql(sequence)} AS {side}_seq",
        f"{side}_time",
    ]


def _round_to_int_sql(column: str) -> str:
    """Return SQL that rounds half to even, since a plain cast truncates. Values that overflow INT become null."""
    return f"try_cast(rint({column}) AS INT)"


def stage_stops(stops: DataFrame) -> DataFrame:
    """Return the reference stops with a non-null id."""
    return stops.filter("stop_id IS NOT NULL").select(
        "stop_id", "stop_name", "lat", "lon"
    )


def stage_corridors(corridors: DataFrame) -> DataFrame:
    """Return the reference corridors with a non-null id."""
    return corridors.filter("corridor_id IS NOT NULL").select(
        "corridor_id", "corridor_name"
    )
