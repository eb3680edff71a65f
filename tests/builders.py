"""Builders for small test DataFrames. All cards, names and places are synthetic."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tapmart.sources.schemas import TAPS, TAPS_FEED

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

at = dt.datetime.fromisoformat
day = dt.date.fromisoformat

DEFAULT_TAP = {
    "pay_card_id": "0000000000000017",
    "pay_card_bank": "dki",
    "pay_card_name": "Test Rider",
    "pay_card_sex": "F",
    "pay_card_birth_date": 1990,
    "corridor_id": "41",
    "corridor_name": "North - South",
    "direction": 0.0,
    "tap_in_stops": "K0001N",
    "tap_in_stops_name": "North Gate",
    "tap_in_stops_lat": -6.0,
    "tap_in_stops_lon": 106.5,
    "stop_start_seq": 1.0,
    "tap_in_time": "2023-04-03 08:00:00",
    "tap_out_stops": "K0002S",
    "tap_out_stops_name": "South Gate",
    "tap_out_stops_lat": -6.1,
    "tap_out_stops_lon": 106.5,
    "stop_end_seq": 9.0,
    "tap_out_time": "2023-04-03 08:30:00",
    "pay_amount": 3500.0,
    "loaded_at": "2023-04-03 09:00:00",
}


def arrow_table(fields: Mapping[str, str], rows: list[Mapping]) -> pa.Table:
    """Build an Arrow table from rows. Missing fields are null, and dates and timestamps may be ISO strings."""
    parsers = {"date": day, "timestamp_ntz": at}

    def build_column(name: str, dtype: str) -> pa.Array:
        raw_values = (row.get(name) for row in rows)
        parsed = [
            (
                parsers[dtype](value)
                if dtype in parsers and isinstance(value, str)
                else value
            )
            for value in raw_values
        ]
        return pa.array(parsed, _ARROW_TYPES[dtype])

    return pa.table({name: build_column(name, dtype) for name, dtype in fields.items()})


def table(spark: SparkSession, schema: str, *rows: object) -> DataFrame:
    """Create a DataFrame from a DDL schema such as ``a int, b string``. Single-column rows may be scalars."""
    fields = dict(field.strip().rsplit(" ", 1) for field in schema.split(","))
    records = [
        dict(zip(fields, row if isinstance(row, tuple) else (row,), strict=True))
        for row in rows
    ]
    return spark.createDataFrame(arrow_table(fields, records), _to_ddl_schema(fields))


def taps(spark: SparkSession, *changes: Mapping) -> DataFrame:
    rows = [
        {**DEFAULT_TAP, "line_no": n, "trans_id": f"T{n}", **overrides}
        for n, overrides in enumerate(changes, 1)
    ]
    return spark.createDataFrame(arrow_table(TAPS, rows), _to_ddl_schema(TAPS))


def feed(spark: SparkSession, *changes: Mapping) -> DataFrame:
    rows = [{**DEFAULT_TAP, **overrides} for overrides in changes]
    return spark.createDataFrame(
        arrow_table(TAPS_FEED, rows), _to_ddl_schema(TAPS_FEED)
    )


def _to_ddl_schema(fields: Mapping[str, str]) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def values(rows: DataFrame, column: object) -> list:
    """Collect a column or expression into a list, preserving row order."""
    return [row[0] for row in rows.select(column).collect()]
