"""Tests for per-file validation and exactly-once CSV ingestion. All files are synthetic and deliberately malformed."""

from __future__ import annotations

from tapmart.quality.layout import IngestRequirements
from tapmart.sources.tap_csv import restore_csv_files
from tapmart.streaming.csv_intake import INTAKE_LEDGER, CsvIntake
from tests.comparison import assert_rows_equal
from tests.faults import stopped_at_commit

INGEST_GATE = IngestRequirements(
    0,
    ("corridor_id", "tap_in_time", "pay_amount"),
    {"tap_in_time": 0.01, "pay_amount": 0.05},
)
HEADER = "corridorID,tapInTime,payAmount"
PAID = "41,2023-05-01 08:00:00,10"
UNPAID = "41,2023-05-01 08:00:00,"


def test_processes_each_file_exactly_once_across_restart(warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    intake = CsvIntake(warehouse, INGEST_GATE)
    input_dir.mkdir()

    def write_and_ingest(files: dict[str, list[str]]) -> None:
        for name, lines in files.items():
            (input_dir / name).write_text("\n".join(lines) + "\n")
        intake.start(str(input_dir)).awaitTermination()

    with stopped_at_commit(INTAKE_LEDGER):
        write_and_ingest(
            {
                "at limit [1].csv": [HEADER, *[PAID] * 19, UNPAID, "cut"],
                "bare.csv": [HEADER],
            }
        )
    assert intake.read_ledger().isEmpty()
    write_and_ingest(
        {
            "over.csv": [HEADER, *[PAID] * 18, UNPAID],
            "blank.csv": [""],
            "later.csv": [HEADER, PAID],
        }
    )

    assert_rows_equal(
        intake.read_ledger(),
        [
            ("at limit [1].csv", 20, 1, "", 0, 1, "accepted", 20, 190.0),
            ("bare.csv", 0, 0, "", 0, 0, "empty", 0, 0.0),
            ("over.csv", 19, 0, "", 0, 1, "too_many_nulls", 0, 0.0),
            (
                "blank.csv",
                0,
                0,
                "corridor_id,tap_in_time,pay_amount",
                0,
                0,
                "missing_columns",
                0,
                0.0,
            ),
            ("later.csv", 1, 0, "", 0, 0, "accepted", 1, 10.0),
        ],
    )
    assert intake.trips.read().count() == 21
    expected_counts = [
        ("wrong field count", 1),
        ("empty", 1),
        ("too_many_nulls", 20),
        ("missing_columns", 1),
    ]
    assert_rows_equal(
        intake.quarantine.read().groupBy("reason").count(), expected_counts
    )


def test_validates_parts_of_restored_file_together(
    warehouse, table, configure, tmp_path
):
    configure({"spark.tapmart.pieceRows": 10})
    lines = [
        ("long.csv", line_id, line)
        for line_id, line in enumerate([HEADER, UNPAID, *[PAID] * 29])
    ]
    input_dir = tmp_path / "inbox"
    intake = CsvIntake(warehouse, INGEST_GATE)
    restore_csv_files(
        table("file_name string, line_id bigint, line_text string", *lines),
        str(input_dir),
    )
    assert len(list(input_dir.glob("*/*.txt"))) > 1
    intake.start(str(input_dir), batch_files=1).awaitTermination()
    assert_rows_equal(
        intake.read_ledger(), [("long.csv", 30, 0, "", 0, 1, "accepted", 30, 290.0)]
    )
