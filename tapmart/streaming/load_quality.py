"""Streaming data quality metrics: null rates and late-arriving taps per load hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tapmart.functions.expressions import exprs, literal
from tapmart.functions.timestamps import truncate
from tapmart.models.checks import RAW_VALIDATOR
from tapmart.sources.tables import Warehouse
from tapmart.streaming.arrivals import start_stream

LIVE_LOAD_QUALITY = "live_load_quality"
LATE_AFTER_HOURS = 6


def load_quality(taps: DataFrame) -> DataFrame:
    """Count nulls and late rows per ``load_hour`` and check the raw validator's null-rate thresholds.

    Accepts a batch or streaming DataFrame.
    """
    thresholds = {
        name: literal(max_rate)
        for name, max_rate in RAW_VALIDATOR.max_null_shares.items()
    }
    hourly_df = taps.groupBy(truncate("loaded_at", "hour").alias("load_hour")).agg(
        *exprs(
            "count(1) AS row_count",
            "count_if(corridor_id IS NULL) AS no_corridor",
            "count_if(tap_in_time IS NULL) AS no_time",
            "count_if(pay_amount IS NULL) AS no_fare",
            f"count_if(loaded_at > tap_in_time + INTERVAL {LATE_AFTER_HOURS} HOURS) AS late_rows",
        )
    )
    within_thresholds = f"no_time / row_count <= {thresholds['tap_in_time']} AND no_fare / row_count <= {thresholds['pay_amount']}"
    return hourly_df.selectExpr("*", f"{within_thresholds} AS gate_passed")


def start_load_quality(
    taps: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that overwrites the load quality report after each micro-batch.

    The streaming state holds one row of counters per hour.
    """
    table = warehouse.table(LIVE_LOAD_QUALITY)

    def write_report(report_df: DataFrame, _batch_id: int) -> None:
        # The report has only one row per hour, so write a single file instead of one per state partition.
        table.replace(report_df.repartition(1))

    return start_stream(
        load_quality(taps),
        warehouse,
        LIVE_LOAD_QUALITY,
        write_report,
        interval,
        "complete",
    )
