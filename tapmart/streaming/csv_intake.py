"""Ingest CSV exports as they arrive, validating each file's header and null rates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tapmart.functions.expressions import exprs, literal
from tapmart.models.checks import RAW_VALIDATOR
from tapmart.models.staging import stage_transactions
from tapmart.operators.lookup import lookup_join
from tapmart.quality.layout import IngestRequirements
from tapmart.runtime import run_concurrently, scratch_tables
from tapmart.sources.schemas import SOURCE_FIELDS, to_ddl
from tapmart.sources.tables import Warehouse, distinct_dates
from tapmart.sources.tap_csv import stream_csv_files, scan_csv
from tapmart.streaming.arrivals import start_stream

INTAKE_TRIPS = "intake_trips"
INTAKE_QUARANTINE = "intake_quarantine"
INTAKE_LEDGER = "intake_ledger"

_BATCHES_PER_RANGE = 256
_LEDGER_SCHEMA = {
    "file_name": "string",
    "good_lines": "bigint",
    "bad_lines": "bigint",
    "missing_columns": "string",
    "no_time": "bigint",
    "no_fare": "bigint",
    "outcome": "string",
    "stored_trips": "bigint",
    "stored_revenue": "double",
}


class CsvIntake:
    """Stage trips from accepted files, quarantine rejected files and bad lines, and record every file in a ledger.

    Every row has a ``file_name`` and a ``file_id`` that distinguishes same-named files in different directories.
    Each table tracks its committed batches and the ledger is written last, so restarts never drop or duplicate a file.
    """

    def __init__(
        self, warehouse: Warehouse, requirements: IngestRequirements = RAW_VALIDATOR
    ) -> None:
        self.warehouse = warehouse
        self.gate = requirements
        self.trips = warehouse.table(INTAKE_TRIPS, partition_by="trip_date")
        self.quarantine = warehouse.table(INTAKE_QUARANTINE, partition_by="batch_range")
        self.ledger = warehouse.table(INTAKE_LEDGER, partition_by="batch_range")

    def start(
        self, input_dir: str, interval: str | None = None, batch_files: int = 10_000
    ) -> StreamingQuery:
        """Ingest up to ``batch_files`` files per micro-batch from ``input_dir``. Files must be added atomically."""
        file_stream = stream_csv_files(self.warehouse.spark, input_dir, batch_files)
        return start_stream(
            file_stream,
            self.warehouse,
            INTAKE_LEDGER,
            partial(self._admit, input_dir),
            interval,
        )

    def read_ledger(self) -> DataFrame:
        """Return one row per processed file with its line counts, ``outcome``, and stored trip count and revenue."""
        if not self.ledger.exists():
            return self.warehouse.spark.createDataFrame([], to_ddl(_LEDGER_SCHEMA))
        return self.ledger.read().select(*_LEDGER_SCHEMA)

    def _admit(self, input_dir: str, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.warehouse.spark
        files = [row.files for row in batch_df.collect()]
        if not files or self.ledger.holds_batch(batch_id):
            return
        batch_columns = {
            "batch_no": lit(batch_id).cast("long"),
            "batch_range": lit(batch_id // _BATCHES_PER_RANGE),
        }
        file_id_sql = "coalesce(file_order.restored_name, file_order.path) AS file_id"
        with scratch_tables(spark, "intake") as persist:
            lines = persist(
                scan_csv(spark, input_dir, only=files).selectExpr(
                    file_id_sql, "* EXCEPT (file_order)"
                )
            )
            file_results = persist(validate_files(lines, self.gate))
            lines_with_outcome = lookup_join(
                lines, file_results.select("file_id", "outcome"), "file_id"
            )
            trips = _accepted_trips(lines_with_outcome).withColumn(
                "batch_no", batch_columns["batch_no"]
            )
            writes = [
                (self.trips, trips),
                (
                    self.quarantine,
                    _set_aside(lines_with_outcome).withColumns(batch_columns),
                ),
            ]
            append_tasks = [partial(table.append, df, batch_id) for table, df in writes]
            *_, dates = run_concurrently(
                spark, [*append_tasks, partial(distinct_dates, trips, "trip_date")]
            )
            stored_trips = self.trips.read(dates).filter(col("batch_no") == batch_id)
            self.ledger.append(
                _with_stored_totals(file_results, stored_trips).withColumns(
                    batch_columns
                ),
                batch_id,
            )


def validate_files(lines: DataFrame, requirements: IngestRequirements) -> DataFrame:
    """Return each file's line counts and its ``outcome``: the first rejection reason, or ``accepted``."""
    # Aggregate one flag per column, because aggregating an array would make Spark sort all lines.
    missing_exprs = (
        f"if(any(array_contains(absent, {name})), {name}, NULL)"
        for name in map(literal, requirements.required_columns)
    )
    time_null_limit, fare_null_limit = (
        literal(requirements.max_null_shares.get(name, 1.0))
        for name in ("tap_in_time", "pay_amount")
    )
    counts = lines.groupBy("file_id", "file_name").agg(
        *exprs(
            "count_if(status = 'good') AS good_lines",
            "count_if(status = 'bad') AS bad_lines",
            f"concat_ws(',', array({', '.join(missing_exprs)})) AS missing_columns",
            "count_if(status = 'good' AND tap_in_time IS NULL) AS no_time",
            "count_if(status = 'good' AND pay_amount IS NULL) AS no_fare",
        )
    )
    return counts.selectExpr(
        "*",
        f"""CASE WHEN missing_columns <> '' THEN 'missing_columns'
                 WHEN good_lines = 0 THEN 'empty'
                 WHEN no_time / good_lines > {time_null_limit} OR no_fare / good_lines > {fare_null_limit} THEN 'too_many_nulls'
                 ELSE 'accepted' END AS outcome""",
    )


def _accepted_trips(lines_with_outcome: DataFrame) -> DataFrame:
    taps = lines_with_outcome.filter("status = 'good' AND outcome = 'accepted'")
    return stage_transactions(taps, keep=("file_id", "file_name")).selectExpr(
        "*", "date(tap_in_time) AS trip_date"
    )


def _set_aside(lines_with_outcome: DataFrame) -> DataFrame:
    """Select the rows to quarantine: bad lines and every line of a rejected file, including its header.

    Bad lines retain their raw text and their own reason; other lines use the file's rejection reason.
    """
    return lines_with_outcome.filter(
        "status = 'bad' OR outcome <> 'accepted'"
    ).selectExpr(
        "file_id",
        "file_name",
        "status",
        "coalesce(reason, outcome) AS reason",
        "line_text",
        *SOURCE_FIELDS,
    )


def _with_stored_totals(file_results: DataFrame, stored_trips: DataFrame) -> DataFrame:
    totals = stored_trips.groupBy("file_id").agg(
        *exprs("count(1) AS stored_trips", "sum(pay_amount) AS stored_revenue")
    )
    zero_filled = {
        name: zeroifnull(name) for name in ("stored_trips", "stored_revenue")
    }
    return file_results.join(totals, "file_id", "left").withColumns(zero_filled)
