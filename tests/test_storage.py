"""Tests for warehouse tables, seeds, CSV ingestion and scratch storage."""

from __future__ import annotations

import gzip
import json
import math
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tapmart.models.dimensions import extract_corridors
from tapmart.plans.ingest import load_csv
from tapmart.runtime import run_concurrently, materialize, scratch_tables, shared_folder
from tapmart.sources.inputs import read_files
from tapmart.sources.locations import Location
from tapmart.sources.schemas import CORRIDORS, STOPS, TAPS
from tapmart.sources.seeds import read_seed, write_seed
from tapmart.sources.tables import Warehouse
from tapmart.sources.tap_csv import restore_csv_files, scan_csv
from tests.builders import at, day, values
from tests.comparison import assert_rows_equal, get_physical_plan


def test_failed_write_preserves_previous_version(spark, warehouse):
    target_table = warehouse.table("numbers")
    target_table.replace(spark.range(2))
    with pytest.raises((PySparkException, Py4JJavaError)):
        target_table.replace(spark.range(50).filter("assert_true(id < 49) IS NULL"))
    assert_rows_equal(target_table.read(), [(0,), (1,)])
    target_table.replace(spark.range(7, 8))
    assert_rows_equal(target_table.read(), [(7,)])


def test_overwrite_preserves_reader_snapshot_and_old_files(spark, warehouse):
    snapshot_df = warehouse.store("numbers", spark.range(1))
    original_folders = warehouse.table("numbers").folders()
    warehouse.store("numbers", spark.range(5, 6))
    assert_rows_equal(snapshot_df, [(0,)])
    assert_rows_equal(spark.table("numbers"), [(5,)])
    assert warehouse.table("numbers").superseded_folders() == original_folders
    assert warehouse.table_names() == ["numbers"]


def test_replace_dates_preserves_other_partitions(table, warehouse):
    target_table = warehouse.table("days", partition_by="d")
    target_table.replace(
        table(
            "d date, n int",
            ("2023-04-01", 1),
            ("2023-04-02", 2),
            (None, 3),
            ("2023-04-04", 4),
        )
    )
    original_folders = set(target_table.folders())
    target_table.replace_dates(
        table("d date, n int", (None, 30), ("2023-04-05", 5)),
        [None, "2023-04-02", "2023-04-05"],
    )

    assert sorted(values(target_table.read(), "n")) == [1, 4, 5, 30]
    assert_rows_equal(
        target_table.read([None, "2023-04-01"]), [(day("2023-04-01"), 1), (None, 30)]
    )
    assert len(original_folders & set(target_table.folders())) == 2
    assert set(warehouse.table("days").superseded_folders()) == original_folders - set(
        target_table.folders()
    )
    assert "PartitionFilters: [isnotnull(d" in get_physical_plan(
        target_table.read().filter("d = DATE '2023-04-04'")
    )


def test_append_is_idempotent_per_batch_and_enforces_schema(spark, warehouse):
    target_table = warehouse.table("numbers")
    for batch_id in (0, 1, 0):
        target_table.append(spark.range(1), batch_id)
    assert target_table.read().count() == 2
    with pytest.raises(ValueError):
        target_table.append(spark.range(1).toDF("other"))


def test_commit_metadata_stays_compact_after_many_appends(spark, warehouse):
    for batch_id in [*range(1, 18), 0]:
        warehouse.table("numbers", partition_by="part").append(
            spark.sql(f"SELECT {batch_id} AS n, 'a' AS part"), batch_id
        )
    assert sorted(values(warehouse.read("numbers"), "n")) == list(range(18))
    latest_commit = json.loads(
        max(Path(warehouse.path).glob("numbers/_commits/*.json")).read_text()
    )
    assert (
        latest_commit["number"],
        latest_commit["batches"],
        len(latest_commit["folders"]),
    ) == (18, [[0, 17]], 2)


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    location = Location(spark, str(tmp_path))
    location.create_text("note.json", "first é")
    with pytest.raises(FileExistsError):
        location.create_text("note.json", "second")
    assert (location.matches("*"), location.read_text("note.json")) == (
        ["note.json"],
        "first é",
    )


def test_missing_input_raises_file_not_found(spark, warehouse, tmp_path):
    (tmp_path / "empty").mkdir()
    for read in (
        lambda: read_files(spark, str(tmp_path / "absent")),
        lambda: read_files(spark, str(tmp_path / "empty")),
        lambda: read_files(spark, str(tmp_path / "empty"), fields=TAPS),
        lambda: read_seed(spark, str(tmp_path / "absent.csv"), STOPS),
        lambda: scan_csv(spark, str(tmp_path / "*.csv")),
        lambda: warehouse.read("absent"),
    ):
        with pytest.raises(FileNotFoundError):
            read()


def test_write_seed_sorts_overwrites_and_round_trips(spark, table, tmp_path):
    path = str(tmp_path / "stops")
    schema = "stop_id string, stop_name string, lat double, lon double"
    rows = [
        ("41", ' a "b", c\\ ', 0.1 + 0.2, -math.inf),
        ("041", "", None, math.nan),
        ("", None, 5e-324, 1e21),
        ("stop_id", "stop_name", None, None),
        ("é", '\0""', 1.0, 1.0),
    ]
    write_seed(table(schema, ("old", "old", 0.0, 0.0)), path, "stop_id")
    output_dir = write_seed(table(schema, *rows), path, "stop_id")

    assert_rows_equal(read_seed(spark, path, STOPS), rows)
    (csv_file,) = Path(output_dir).glob("*.csv")
    first_fields = [
        line.split(",")[0] for line in csv_file.read_text(encoding="utf-8").splitlines()
    ]
    assert first_fields == ["stop_id", '""', "041", "41", "stop_id", "é"]


def test_read_seed_validates_header_against_schema(spark, tmp_path):
    valid_path = tmp_path / "good.csv"
    swapped_path = tmp_path / "swapped.csv"
    valid_path.write_bytes(b"corridor_id,corridor_name\r\n01,One\r\n")
    swapped_path.write_text("corridor_name,corridor_id\nOne,01\n")
    assert_rows_equal(read_seed(spark, str(valid_path), CORRIDORS), [("01", "One")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_seed(spark, str(swapped_path), CORRIDORS).collect()


def test_load_csv_maps_columns_by_name_and_quarantines_malformed_lines(
    spark, warehouse, tmp_path
):
    # Synthetic test data with intentionally malformed lines.
    header = "transID,payAmount,tapInTime,deviceID"
    malformed_lines = {
        "short,1": "wrong field count",
        " ": "wrong field count",
        "long,1,,,": "wrong field count",
        '"open,1,,': "broken quoting",
        "word,free,,": "unreadable pay_amount",
        "late,1,2023-02-29 10:00:00,": "unreadable tap_in_time",
        header: "repeated header",
    }
    valid_lines = [
        '"a, ""b""",1e3,2023-03-12 02:30:00,x',
        ' 5" pad,,"",',
        "",
        "007,-.5,,",
        "007,-.5,,",
    ]
    input_dir = tmp_path / "exports"
    input_dir.mkdir()
    (input_dir / "a b+c.csv").write_bytes(
        "\r\n".join([header, *valid_lines, *malformed_lines]).encode("utf-8-sig")
    )
    (input_dir / "z.csv.gz").write_bytes(
        gzip.compress(b'"PAY_AMOUNT",TRANS_ID\n2,zipped\n')
    )

    result = load_csv(warehouse, str(input_dir))
    assert result.taps.orderBy("file_order").select(
        "file_name", "trans_id", "pay_amount", "tap_in_time"
    ).collect() == [
        ("a b+c.csv", 'a, "b"', 1000.0, at("2023-03-12 02:30")),
        ("a b+c.csv", ' 5" pad', None, None),
        ("a b+c.csv", "007", -0.5, None),
        ("a b+c.csv", "007", -0.5, None),
        ("z.csv.gz", "zipped", 2.0, None),
    ]
    assert_rows_equal(
        result.quarantine,
        [("a b+c.csv", line, reason, 1) for line, reason in malformed_lines.items()],
    )
    assert spark.table("raw_taps").count() == 5


def test_restored_lines_reconcile_as_valid_quarantined_empty_or_header(
    spark, table, warehouse, tmp_path
):
    # Synthetic test data with intentionally malformed lines.
    long_name = "é/" * 100 + ".csv"
    typed_lines = ["transID,payAmount", "B\rC,2", "", "transID,payAmount", "D,3\r"]
    string_lines = ["corridorID,transID", "corridorID,transID", "41,E\r"]
    rows = [
        (name, n, line)
        for name, lines in [(long_name, typed_lines), ("b.csv", string_lines)]
        for n, line in enumerate(lines)
    ]
    restore_csv_files(
        table("file_name string, line_id bigint, line_text string", *rows),
        str(tmp_path / "csv"),
    )

    result = load_csv(warehouse, str(tmp_path / "csv"))
    valid_rows = (
        result.taps.orderBy("file_order").select("file_name", "trans_id").collect()
    )
    assert valid_rows == [("b.csv", "transID"), ("b.csv", "E\r"), (long_name, "B\rC")]
    expected_quarantine = [
        ("transID,payAmount", "repeated header", 1),
        ("D,3\r", "unreadable pay_amount", 1),
    ]
    assert_rows_equal(result.quarantine.drop("file_name"), expected_quarantine)
    assert len(valid_rows) + len(expected_quarantine) + typed_lines.count(
        ""
    ) + result.headers.count() == len(rows)


def test_scan_csv_preserves_line_order_across_splits(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    (tmp_path / "big.csv").write_text(
        "payAmount,transID\n" + "".join(f"{n},T{n}\n" for n in range(2000))
    )
    valid_df = scan_csv(spark, str(tmp_path / "big.csv")).filter("status = 'good'")
    assert valid_df.select("file_order.split_start").distinct().count() > 5
    assert values(valid_df.orderBy("file_order"), "pay_amount") == list(range(2000))


def test_dimensions_from_csv_follow_file_and_line_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "corridorID,corridorName\n1,\n1,First\n1,A later line\n"
    )
    (tmp_path / "b.csv").write_text(
        "corridorName,corridorID\n" + "A later file,1\nSecond,2\n" * 20
    )
    taps_df = scan_csv(spark, str(tmp_path)).filter("status = 'good'")
    assert_rows_equal(extract_corridors(taps_df), [("1", "First"), ("2", "Second")])


def test_scratch_storage_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert Warehouse.scratch(spark).path.startswith(checkpoint_dir)


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    shared_dir = Path(shared_folder(spark))
    with pytest.raises(ConnectionAbortedError), scratch_tables(
        spark, "doomed"
    ) as write_scratch:
        result_df = materialize(write_scratch(spark.range(3)))
        assert list(shared_dir.glob("doomed-*"))
        raise ConnectionAbortedError
    assert not list(shared_dir.glob("doomed-*"))
    assert result_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, lambda: "second"]) == [
        5,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
