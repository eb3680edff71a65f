"""Generate edge-case tables with nulls, duplicates, skewed keys, extreme values and malformed CSV lines.

All data is synthetic, and the invalid values are intentional.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from pathlib import Path

import pyarrow.parquet as pq

from tapmart.sources.schemas import DECLARED_TABLES, SOURCE_FIELDS
from tests.builders import arrow_table, at

_MIRROR_COLUMNS = (
    "trans_id",
    "pay_card_bank",
    "corridor_id",
    "tap_in_stops",
    "tap_in_time",
    "pay_amount",
)
_PRIOR_COLUMNS = (
    "trans_id",
    "tap_in_time",
    "tap_out_time",
    "pay_card_id",
    "pay_card_bank",
    "corridor_id",
)
_PRIOR_COLUMNS += ("tap_in_stops", "tap_out_stops", "pay_card_sex")
_PRIOR_INTEGER_FIELDS = dict.fromkeys(
    ("direction", "pay_amount", "pay_card_age"), "int"
)
_TABLE_SCHEMAS = {
    **DECLARED_TABLES,
    "taps_mirror": {name: SOURCE_FIELDS[name] for name in _MIRROR_COLUMNS},
    "taps_prior": {name: SOURCE_FIELDS[name] for name in _PRIOR_COLUMNS}
    | _PRIOR_INTEGER_FIELDS,
    "orders": {
        "o_orderkey": "bigint",
        "o_totalprice": "double",
        "o_orderdate": "timestamp_ntz",
    },
    "pages": {"page_id": "bigint", "url": "string"},
}

_NAMES = [
    "North - South",
    "NORTH - SOUTH",
    "Zéli Röw",
    "ZÉLI RÖW",
    'The "Old" Gate, east',
    "",
    "  ",
    " padded ",
    "N/A",
    "UNKNOWN 99",
    "TEST card",
    "closed, see notice 7",
    "back\\slash\\",
    "two\nlines \n",
    "carriage\r\nreturn\r",
    "#hash",
    "🚌🚌🚌",
    "long " * 500,
]
_CORRIDORS = ["41", "041", "41 ", "54F", "54f", "ZX.68", "Q12", "", "🚌", "～", "7\n"]
_STOPS = [f"K{number:04d}N" for number in range(14)] + ["k0001n", "", "it's"]
_BANKS = [
    "dki",
    "DKI",
    "emoney",
    "brizzi",
    "bni",
    "online",
    "flazz",
    " dki",
    "",
    "Test",
    "unknown",
]
_FARES = [3500.0, 0.0, -0.0, 4500.0, 20000.0, 20000.5, -3500.0, 0.125, 1e9]
_SEQUENCES = [1.0, 0.0, 2.5, 3.5, -0.5, 9.0, 31.0, 2147483647.4, 1e12]
_EDGE_CASE_TIMESTAMPS = [
    "2023-03-12 02:30:00",
    "2023-11-05 01:30:00",
    "1969-12-31 23:59:59.500000",
    "1582-10-10 12:00:00",
    "2024-02-29 12:00:00",
    "2023-04-29 00:00:00",
    "2023-05-01 00:00:00",
]
_URLS = [
    "https://example.org/a/b?utm_source=feed&x=1#top",
    "android-app://app.example/path",
    "example.org",
    "example.org?q=a/b",
    "example.org?utm_source=",
    "http://example.org/?next=https://example.net/x&utm_source=autm_source=b",
    "HTTP://EXAMPLE.ORG/\n/",
    "",
    None,
]


def write_tables(output_dir: Path, taps: int, seed: int = 7) -> str:
    """Write all query input tables as Parquet, scaled by the tap count. Tables are empty if `taps` is 0."""
    for name, rows in _EdgeCaseRowGenerator(seed).tables(taps).items():
        pq.write_table(
            arrow_table(_TABLE_SCHEMAS[name], rows if taps else []),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _EdgeCaseRowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, options: list) -> object:
        """Sample a skewed value: None (6%), the first option (34%) or a uniformly chosen option (60%)."""
        sample = self.random.random()
        return (
            None
            if sample < 0.06
            else options[0] if sample < 0.4 else self.random.choice(options)
        )

    def tables(self, num_taps: int) -> dict[str, list[dict]]:
        records = [self.record(num_taps) for _ in range(num_taps)]
        records += self.random.sample(records, num_taps // 10)
        line_numbers = sorted(
            self.random.sample(range(-20, len(records) + 20), len(records))
        )
        deliveries = [
            self.delivery(delivery_no, num_taps) for delivery_no in range(num_taps // 3)
        ]
        return {
            "taps": [
                {**row, "line_no": n, "loaded_at": self.april_time()}
                for n, row in zip(line_numbers, records)
            ],
            "taps_feed": deliveries + deliveries[::7],
            "taps_mirror": records[num_taps // 5 :]
            + [self.record(num_taps) for _ in range(num_taps // 5)],
            "taps_prior": [
                self.older(index, row) for index, row in enumerate(records[::9])
            ],
            "tap_lines": self.csv_lines(records),
            "stops": [
                self.stop(stop_id)
                for stop_id in _STOPS[:-4] + [f"R{n}" for n in range(40)]
            ],
            "corridors": [
                {"corridor_id": corridor_id, "corridor_name": self.pick(_NAMES)}
                for corridor_id in _CORRIDORS[::2]
            ],
            "orders": [self.order(order_key) for order_key in range(num_taps)],
            "pages": [
                {"page_id": page_id, "url": url} for page_id, url in enumerate(_URLS)
            ],
        }

    def april_time(self) -> dt.datetime:
        half_hours = self.random.randrange(31) * 48 + self.random.choice(
            [0, 14, 15, 16, 18, 21, 24, 47]
        )
        jitter = dt.timedelta(seconds=self.random.choice([0, 0, 0, 1, 59.999999]))
        return at("2023-04-01") + half_hours * dt.timedelta(minutes=30) + jitter

    def record(self, num_taps: int) -> dict:
        use_edge_case_time = self.random.random() < 0.1
        tap_in = (
            self.pick([at(text) for text in _EDGE_CASE_TIMESTAMPS])
            if use_edge_case_time
            else self.april_time()
        )
        duration_sec = self.pick([1800, 0, 20, -600, 3600, 18000, 18060, 90000])
        record = {
            "trans_id": self.pick(
                ["HOT000000001", "", "ABCDEFGH1234\n"]
                + [f"T{n:011d}" for n in range(num_taps)]
            ),
            "pay_card_id": self.pick(
                ["0" * 16, "", "123"] + [f"{n:016d}" for n in range(1, 25)]
            ),
            "pay_card_bank": self.pick(_BANKS),
            "pay_card_name": self.pick(_NAMES),
            "pay_card_sex": self.pick(["F", "M", "M", "f", "U", ""]),
            "pay_card_birth_date": self.pick(
                [1990, 1920, 2020, 1943, 2008, 2022, -(2**31), 2**31 - 1]
            ),
            "corridor_id": self.pick(_CORRIDORS),
            "corridor_name": self.pick(_NAMES),
            "direction": self.pick([0.0, 1.0, -0.0, 0.5, 1.5, -1.0, 1e300]),
            "stop_start_seq": self.pick(_SEQUENCES),
            "stop_end_seq": self.pick(_SEQUENCES),
            "tap_in_time": tap_in,
            "tap_out_time": (
                None
                if duration_sec is None
                else (tap_in or self.april_time()) + dt.timedelta(seconds=duration_sec)
            ),
            "pay_amount": self.pick(_FARES),
        }
        for stop_column in ("tap_in_stops", "tap_out_stops"):
            record[stop_column] = self.pick(_STOPS)
            record[f"{stop_column}_name"] = self.pick(_NAMES)
            record[f"{stop_column}_lat"] = self.pick(
                [-6.2, -6.21, -6.3, 0.0, 106.8, 90.0]
            )
            record[f"{stop_column}_lon"] = self.pick([106.8, 106.85, 0.0, -6.2, -180.0])
        return record

    def older(self, index: int, record: dict) -> dict:
        """Convert a record to the prior month's schema, shifting tap-in back 30 days for odd indexes."""
        tap_in = record["tap_in_time"]
        return record | {
            "tap_in_time": (
                tap_in - dt.timedelta(days=30) if tap_in and index % 2 else tap_in
            ),
            "pay_card_sex": ["L", "P", "F", "p", None][index % 5],
            "pay_card_age": [33, None, 2**31 - 1][index % 3],
            "direction": index % 3,
            "pay_amount": self.pick([3500, 0, -1, 2**31 - 1]),
        }

    def delivery(self, delivery_no: int, num_taps: int) -> dict:
        sent_epoch = self.pick(
            [1683246911, 0, -1, 1678615200, 4102444800, 4102444801, 2**63 - 1]
        )
        revision = self.pick([1, 2, 3, -(2**31), 2**31 - 1])
        return {
            **self.record(num_taps),
            "delivery_no": delivery_no,
            "revision": revision,
            "sent_epoch": sent_epoch,
        }

    def stop(self, stop_id: str) -> dict:
        lat, lon = self.pick(
            [
                (-6.2, 106.8),
                (89.997, 10.0),
                (0.0, 179.998),
                (0.0, -179.999),
                (95.0, 0.0),
            ]
        ) or (None, 1)
        jittered_coords = (
            None if lat is None else lat + self.random.random() / 300,
            lon + self.random.random() / 300,
        )
        return dict(
            zip(
                ("stop_id", "stop_name", "lat", "lon"),
                (stop_id, self.pick(_NAMES), *jittered_coords),
            )
        )

    def order(self, order_key: int) -> dict:
        offset_hours = self.pick(
            [
                0,
                self.random.randrange(-2000, 2000),
                self.random.randrange(-30000, 60000),
            ]
        )
        order_time = (
            None
            if offset_hours is None
            else at("1998-01-01 02:30") + dt.timedelta(hours=offset_hours)
        )
        return {
            "o_orderkey": order_key,
            "o_totalprice": self.pick(_FARES),
            "o_orderdate": order_time,
        }

    def csv_lines(self, records: list[dict]) -> list[dict]:
        columns = list(SOURCE_FIELDS)
        headers = {
            "plain.csv": columns,
            "a b/ü=%41+.csv": [
                name.upper().replace("_", "") for name in reversed(columns)
            ],
            "_hidden.csv": [*columns[:-1], "fare", "deviceID"],
            "001": ["corridor_id", "tap_in_time", " pay_amount"],
            "": columns,
        }
        lines = [(file_name, ",".join(header)) for file_name, header in headers.items()]
        for record in records[::3]:
            file_name = self.random.choice(list(headers))
            lines.append((file_name, self.csv_line(record, headers[file_name])))
        lines.append(("header only.csv", ",".join(columns)))
        return [
            {"line_id": n - 30, "file_name": name, "line_text": text}
            for n, (name, text) in enumerate(lines)
        ]

    def csv_line(self, record: dict, header: list[str]) -> str:
        values_by_column = {
            name.replace("_", ""): value for name, value in record.items()
        }
        fields = [
            values_by_column.get(name.lower().replace("_", ""), "x") for name in header
        ]
        if self.random.random() < 0.3:
            malformed_values = [
                "free",
                " 1",
                "1.5",
                "NaN",
                "2023-02-30 00:00:00",
                "2023-04-01",
                "99999999999",
                "-6,6",
            ]
            fields[self.random.randrange(len(fields))] = self.random.choice(
                malformed_values
            )
        buffer = io.StringIO()
        csv.writer(buffer).writerow(fields)
        line = buffer.getvalue().replace("\r", "").replace("\n", "")
        malformed_lines = [
            "",
            " ",
            line + ",",
            line[: len(line) // 2],
            ",".join(header),
            f'"{line}',
        ]
        return (
            self.random.choice(malformed_lines) if self.random.random() < 0.2 else line
        )
