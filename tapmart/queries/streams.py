"""Streaming jobs, each run until all available source files have been processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapmart.queries.layers import restored_csv_folder
from tapmart.sources.inputs import table_path
from tapmart.sources.schemas import DECLARED_TABLES
from tapmart.sources.tables import Warehouse
from tapmart.streaming.arrivals import read_parquet_stream
from tapmart.streaming.csv_intake import CsvIntake
from tapmart.streaming.feed import FEED_DELIVERIES, start_feed_ingest
from tapmart.streaming.journeys import CARD_JOURNEYS, start_card_journeys
from tapmart.streaming.load_quality import LIVE_LOAD_QUALITY, start_load_quality
from tapmart.streaming.ridership import LIVE_DAILY_RIDERSHIP, start_daily_ridership


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    source: str,
    start: Callable[[DataFrame, Warehouse], StreamingQuery],
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    start(
        read_parquet_stream(
            spark, table_path(data_dir, source), DECLARED_TABLES[source]
        ),
        warehouse,
    ).awaitTermination()
    return warehouse


def stream_daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tap stream into trips, revenue and exact distinct riders per day and corridor."""
    mart = _run_stream_to_completion(
        spark, data_dir, "taps", start_daily_ridership
    ).read(LIVE_DAILY_RIDERSHIP)
    return mart.select(
        "trip_date",
        "corridor_id",
        "total_trips",
        "complete_trips",
        "total_revenue",
        "unique_riders",
    )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed as a stream and return each delivery exactly once."""
    return (
        _run_stream_to_completion(spark, data_dir, "taps_feed", start_feed_ingest)
        .read(FEED_DELIVERIES)
        .drop("delivery_range")
    )


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null rates and late-arriving rows per load hour."""
    return _run_stream_to_completion(spark, data_dir, "taps", start_load_quality).read(
        LIVE_LOAD_QUALITY
    )


def stream_card_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's trips into journeys, with at most 90 minutes between consecutive boardings."""
    return (
        _run_stream_to_completion(spark, data_dir, "taps", start_card_journeys)
        .read(CARD_JOURNEYS)
        .drop("start_date")
    )


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived CSV files and return each file's status, rejection reason and load results."""
    intake = CsvIntake(Warehouse.scratch(spark))
    intake.start(restored_csv_folder(spark, data_dir)).awaitTermination()
    return intake.read_ledger()
