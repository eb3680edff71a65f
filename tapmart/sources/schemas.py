"""Input table schemas. IDs are strings, so ``41`` and ``041`` remain distinct corridors."""

from __future__ import annotations

from collections.abc import Mapping

# The 22 fields of the operator's export, in header order.
SOURCE_FIELDS = {
    "trans_id": "string",
    "pay_card_id": "string",
    "pay_card_bank": "string",
    "pay_card_name": "string",
    "pay_card_sex": "string",
    "pay_card_birth_date": "int",
    "corridor_id": "string",
    "corridor_name": "string",
    "direction": "double",
    "tap_in_stops": "string",
    "tap_in_stops_name": "string",
    "tap_in_stops_lat": "double",
    "tap_in_stops_lon": "double",
    "stop_start_seq": "double",
    "tap_in_time": "timestamp_ntz",
    "tap_out_stops": "string",
    "tap_out_stops_name": "string",
    "tap_out_stops_lat": "double",
    "tap_out_stops_lon": "double",
    "stop_end_seq": "double",
    "tap_out_time": "timestamp_ntz",
    "pay_amount": "double",
}

TAPS = {"line_no": "bigint", **SOURCE_FIELDS, "loaded_at": "timestamp_ntz"}
TAPS_FEED = {
    "delivery_no": "bigint",
    **SOURCE_FIELDS,
    "revision": "int",
    "sent_epoch": "bigint",
}
TAP_LINES = {"line_id": "bigint", "file_name": "string", "line_text": "string"}
STOPS = {"stop_id": "string", "stop_name": "string", "lat": "double", "lon": "double"}
CORRIDORS = {"corridor_id": "string", "corridor_name": "string"}
SUITE_CHECKS = {
    "check_name": "string",
    "table_name": "string",
    "check_type": "string",
    "expression": "string",
    "row_condition": "string",
    "group_by": "array<string>",
    "min_value": "double",
    "max_value": "double",
    "value_set": "array<string>",
    "pattern": "string",
    "other_table": "string",
    "other_column": "string",
    "tolerance": "double",
    "severity": "string",
}

DECLARED_TABLES = {
    "taps": TAPS,
    "taps_feed": TAPS_FEED,
    "tap_lines": TAP_LINES,
    "stops": STOPS,
    "corridors": CORRIDORS,
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
