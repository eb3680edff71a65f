"""Tests for CLI commands and their exit codes."""

from __future__ import annotations

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapmart.cli import BAD_INPUT, CHECK_FAILED, OK, main
from tapmart.models.marts import MARTS
from tapmart.plans.serve import PANELS
from tapmart.sources.inputs import table_path
from tapmart.sources.schemas import SOURCE_FIELDS, TAPS, TAPS_FEED
from tests.builders import DEFAULT_TAP, arrow_table, values

CLEAN_TAPS = [
    {
        **DEFAULT_TAP,
        "line_no": line_no,
        "trans_id": f"T{line_no}",
        "tap_in_stops": stop_id,
    }
    for line_no, stop_id in enumerate(["K0001N", "K0001N", "K0003E", None])
]


def write_taps(path, rows, fields=TAPS) -> str:
    pq.write_table(arrow_table(fields, rows), path)
    return str(path)


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    return write_taps(tmp_path_factory.mktemp("export") / "taps.parquet", CLEAN_TAPS)


@pytest.fixture(scope="module")
def built(export, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("built"))
    assert main(["seeds", export, path]) == OK
    assert (
        main(["build", export, path, "--stops", f"{path}/seeds/stops", "--strict"])
        == OK
    )
    return path


def test_missing_input_prints_error_message(spark, tmp_path, capsys):
    assert main(["profile", str(tmp_path / "absent")]) == BAD_INPUT
    assert "No input at" in capsys.readouterr().err


def test_build_fails_on_missing_column(spark, tiny_dir, tmp_path, capsys):
    assert (
        main(["build", table_path(tiny_dir, "taps_prior"), str(tmp_path)]) == BAD_INPUT
    )
    assert "tap_in_stops_name" in capsys.readouterr().err


def test_profile(export, capsys):
    assert main(["profile", export]) == OK
    assert "2023-04-03 08:00:00" in capsys.readouterr().out


def test_verify_reports_missing_columns(export, tiny_dir, capsys):
    assert main(["verify", export, "--min-rows", "4"]) == OK
    assert main(["verify", export]) == CHECK_FAILED
    assert (
        main(["verify", export, table_path(tiny_dir, "taps_prior"), "--min-rows", "4"])
        == CHECK_FAILED
    )
    assert "pay_card_birth_date, corridor_name" in capsys.readouterr().out


def test_verify_detects_missing_columns_from_csv_headers(warehouse, tmp_path, capsys):
    (tmp_path / "narrow.csv").write_text(
        "transID,corridorID,tapInTime,payAmount\nT1,41,2023-04-03 08:00:00,1\n"
    )
    assert main(["load", str(tmp_path / "narrow.csv"), warehouse.path]) == OK
    assert main(["verify", warehouse.path, "--min-rows", "1"]) == CHECK_FAILED
    assert "pay_card_birth_date, corridor_name" in capsys.readouterr().out

    sparse_record = {
        "trans_id": "T1",
        "corridor_id": "41",
        "tap_in_time": "2023-04-03 08:00:00",
        "pay_amount": "1",
    }
    lines = [
        ",".join(SOURCE_FIELDS),
        ",".join(sparse_record.get(name, "") for name in SOURCE_FIELDS),
    ]
    (tmp_path / "sparse.csv").write_text("\n".join(lines))
    assert main(["load", str(tmp_path / "sparse.csv"), warehouse.path]) == OK
    assert main(["verify", warehouse.path, "--min-rows", "1"]) == OK


def test_count_option_applies_only_to_top_n_panels(built, tmp_path):
    assert (
        main(
            [
                "panel",
                "top-stops",
                built,
                "--count",
                "1",
                "--output",
                str(tmp_path / "top"),
            ]
        )
        == OK
    )
    assert pq.read_table(tmp_path / "top")["stop_id"].to_pylist() == ["K0001N"]
    assert main(["panel", "kpis", built, "--count", "1"]) == BAD_INPUT


def test_gate_passes_with_warnings_and_writes_only_report(export, warehouse):
    assert main(["gate", export, warehouse.path]) == OK
    assert warehouse.table_names() == ["gate_results"]
    assert sorted(values(warehouse.read("gate_results"), "status")) == ["pass"] * 61 + [
        "warn"
    ]


def test_quality_errors_fail_gate_and_strict_build_but_not_default_build(
    spark, tiny_dir, tmp_path, capsys
):
    duplicates_path = write_taps(tmp_path / "taps.parquet", CLEAN_TAPS * 2)
    lookup_args = [
        "--stops",
        table_path(tiny_dir, "stops"),
        "--corridors",
        table_path(tiny_dir, "corridors"),
    ]
    assert main(["build", duplicates_path, str(tmp_path / "a"), *lookup_args]) == OK
    assert (
        main(["gate", duplicates_path, str(tmp_path / "b"), *lookup_args])
        == CHECK_FAILED
    )
    assert (
        main(["build", duplicates_path, str(tmp_path / "c"), *lookup_args, "--strict"])
        == CHECK_FAILED
    )
    assert (
        "Skipped: int_trips_enriched, mart_daily_ridership" in capsys.readouterr().out
    )


def test_reconcile_fails_on_mismatch(export, built, tmp_path):
    assert main(["reconcile", export, built]) == OK
    assert (
        main(
            ["reconcile", write_taps(tmp_path / "fewer.parquet", CLEAN_TAPS[1:]), built]
        )
        == CHECK_FAILED
    )


def test_rebuild_from_csv_is_idempotent(warehouse, tmp_path):
    csv_path = tmp_path / "export.csv"
    with csv_path.open("w", newline="") as file:
        writer = csv.DictWriter(file, SOURCE_FIELDS, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(CLEAN_TAPS)
    assert main(["load", str(csv_path), warehouse.path]) == OK
    assert main(["verify", warehouse.path, "--min-rows", "4"]) == OK
    assert main(["sql", "SELECT count(*) FROM raw_taps", warehouse.path]) == OK
    assert main(["rebuild", str(csv_path), warehouse.path, "--strict"]) == CHECK_FAILED
    assert not warehouse.table("mart_daily_ridership").exists()
    for _ in range(2):
        assert main(["rebuild", str(csv_path), warehouse.path]) == OK
        assert values(warehouse.read("mart_daily_ridership"), "total_trips") == [4]


@pytest.mark.parametrize("name", PANELS)
def test_every_panel_returns_rows(built, tmp_path, name):
    assert main(["panel", name, built, "--output", str(tmp_path / "out")]) == OK
    assert len(pq.read_table(tmp_path / "out")) > 0


def test_panel_filters_by_corridor(built, tmp_path):
    for corridor, expected_lines in [("41", ["41,8,4"]), ("7", [])]:
        output_args = ["--output", str(tmp_path / corridor), "--format", "csv"]
        assert (
            main(
                ["panel", "hourly-totals", built, "--corridor", corridor, *output_args]
            )
            == OK
        )
        (file,) = (tmp_path / corridor).glob("*.csv")
        assert file.read_text().splitlines() == [
            "corridor_id,hour_of_day,trip_count",
            *expected_lines,
        ]
    assert main(["panel", "kpis", built, "--corridor", "41"]) == BAD_INPUT


def test_sql_queries_tables_and_views(export, built, capsys):
    statement = (
        "SELECT concat_ws('/', (SELECT sum(total_trips) FROM mart_daily_ridership),"
        " (SELECT count(*) FROM stg_stops), (SELECT max(duration_min) FROM int_trips_enriched)) AS found"
    )
    assert main(["sql", statement, built, "--taps", export]) == OK
    assert "4/2/30" in capsys.readouterr().out


@pytest.mark.parametrize("severity, status", [("warn", OK), ("error", CHECK_FAILED)])
def test_check_fails_on_errors_only(
    spark, tiny_dir, tmp_path, capsys, severity, status
):
    suite_path = tmp_path / "suite.toml"
    suite_path.write_text(
        f'taps = [{{ check = "is_null", column = "line_no", severity = "{severity}" }}]'
    )
    assert main(["check", str(suite_path), tiny_dir, "--details"]) == status
    assert "pay_card_bank" in capsys.readouterr().out


def test_stateful_commands_write_expected_row_counts(export, warehouse, tmp_path):
    feed_path = write_taps(
        tmp_path / "feed.parquet", [{"delivery_no": 1, "trans_id": "new"}], TAPS_FEED
    )
    for command in (
        ["increment", export, warehouse.path, "--load-no", "1"],
        ["upsert", feed_path, warehouse.path, "--export", export],
        ["publish", export, warehouse.path],
        ["snapshot", export, warehouse.path],
        ["stream", "card-journeys", export, warehouse.path],
    ):
        assert main(command) == OK
    expected_counts = {
        "mart_daily_incremental": 1,
        "current_transactions": 5,
        "validated_taps": 4,
        "corridor_name_history": 1,
        "card_journeys": 1,
    }
    assert {
        name: warehouse.read(name).count() for name in expected_counts
    } == expected_counts


def test_predefined_query_prints_and_stores_result(warehouse, tiny_dir, capsys):
    assert main(["query", "distance_bands", tiny_dir, "--store", warehouse.path]) == OK
    assert warehouse.table_names() == ["distance_bands"]
    assert "avg_miles" in capsys.readouterr().out


def test_restate_from_same_feed_is_idempotent(export, warehouse, tmp_path):
    feed_path = write_taps(
        tmp_path / "feed.parquet",
        [{**DEFAULT_TAP, "delivery_no": 1, "trans_id": "late"}],
        TAPS_FEED,
    )
    assert main(["restate", feed_path, warehouse.path]) == BAD_INPUT
    assert main(["restate", feed_path, warehouse.path, "--export", export]) == OK
    tables = [
        warehouse.table(name)
        for name in ["mart_changes", *(mart.name for mart in MARTS)]
    ]
    versions = [table.version() for table in tables]
    assert main(["restate", feed_path, warehouse.path]) == OK
    assert [table.version() for table in tables] == versions
    assert values(warehouse.read("mart_changes"), "change_type") == ["changed"] * 4


def test_intake_reports_rejected_files(warehouse, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "narrow.csv").write_text("transID,corridorID\nT1,41\n")
    assert main(["intake", str(inbox), warehouse.path]) == OK
    assert "narrow.csv" in capsys.readouterr().out


@pytest.mark.parametrize(
    "column, status", [("stop_id", OK), ("no_such_column", CHECK_FAILED)]
)
def test_table_driven_suite_fails_when_check_cannot_run(
    spark, tiny_dir, tmp_path, column, status
):
    check_config = {
        "check_name": "filled",
        "table_name": "stops",
        "check_type": "not_null",
        "expression": column,
    }
    pq.write_table(pa.Table.from_pylist([check_config]), tmp_path / "suite.parquet")
    assert main(["check", str(tmp_path / "suite.parquet"), tiny_dir]) == status
