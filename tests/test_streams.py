"""Tests that streaming results match batch results regardless of micro-batch boundaries, input order or restarts."""

from __future__ import annotations

import random
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tapmart.models.flows import single_leg_journeys
from tapmart.models.staging import stage_transactions
from tapmart.queries.equivalents import equivalent_sql
from tapmart.sources.inputs import table_path
from tapmart.sources.schemas import DECLARED_TABLES
from tapmart.streaming.arrivals import read_parquet_stream
from tapmart.streaming.feed import (
    DELIVERIES_PER_RANGE,
    FEED_DELIVERIES,
    append_new_deliveries,
    start_feed_ingest,
)
from tapmart.streaming.journeys import CARD_JOURNEYS, merge_legs, start_card_journeys
from tapmart.streaming.load_quality import LIVE_LOAD_QUALITY, start_load_quality
from tapmart.streaming.ridership import LIVE_DAILY_RIDERSHIP, start_daily_ridership
from tests.builders import at, values
from tests.comparison import assert_rows_equal, connect_duckdb
from tests.faults import stopped_at_commit


@pytest.mark.parametrize(
    "start, source, stored, statement",
    [
        (start_daily_ridership, "taps", LIVE_DAILY_RIDERSHIP, "stream_daily_ridership"),
        (start_load_quality, "taps", LIVE_LOAD_QUALITY, "stream_load_quality"),
        (start_card_journeys, "taps", CARD_JOURNEYS, "stream_card_journeys"),
        (start_feed_ingest, "taps_feed", FEED_DELIVERIES, "stream_feed_ingest"),
    ],
)
def test_stream_matches_batch_with_out_of_order_input_and_restarts(
    spark, warehouse, odd_dir, tmp_path, start, source, stored, statement
):
    source_table = pq.read_table(table_path(odd_dir, source))
    shuffled_indices = random.Random(1).sample(
        range(len(source_table)), len(source_table)
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_parts_and_run_stream(*parts: int) -> None:
        for part in parts:
            pq.write_table(
                source_table.take(shuffled_indices[part::3]),
                input_dir / f"part-{part}.parquet",
            )
        start(
            read_parquet_stream(
                spark, str(input_dir), DECLARED_TABLES[source], batch_bytes=1
            ),
            warehouse,
        ).awaitTermination()

    with stopped_at_commit(stored, committed=True):
        write_parts_and_run_stream(0)
    assert not warehouse.read(stored).isEmpty()
    with stopped_at_commit(stored):
        write_parts_and_run_stream(1)
    write_parts_and_run_stream(2)

    expected = connect_duckdb(odd_dir).sql(equivalent_sql(statement))
    assert_rows_equal(
        warehouse.read(stored).select(*expected.columns), expected.fetchall()
    )


def test_late_arriving_tap_merges_journeys_across_midnight(warehouse, taps):
    journeys_table = warehouse.table(CARD_JOURNEYS, partition_by="start_date")
    batches = [
        ["2023-04-03 22:30", "2023-04-04 01:30", "2023-04-09 08:00"],
        ["2023-04-04 00:00"],
        ["2023-04-04 03:00"],
    ]
    for batch_id, tap_times in enumerate(batches):
        legs_df = single_leg_journeys(
            stage_transactions(taps(*({"tap_in_time": time} for time in tap_times)))
        )
        merge_legs(journeys_table, legs_df, batch_id)

    assert_rows_equal(
        journeys_table.read().select("first_tap_in", "last_tap_in", "legs"),
        [
            (at("2023-04-03 22:30"), at("2023-04-04 03:00"), 4),
            (at("2023-04-09 08:00"), at("2023-04-09 08:00"), 1),
        ],
    )
    assert [
        folder[-10:] for folder in journeys_table.folders() if "=v1-" in folder
    ] == ["2023-04-09"]


def test_merge_legs_prunes_unaffected_date_partitions(warehouse, taps):
    journeys_table = warehouse.table(CARD_JOURNEYS, partition_by="start_date")
    hourly_tap_times = [
        f"2023-04-0{day} {hour:02d}:00" for day in (1, 2, 3) for hour in range(24)
    ]
    other_card_taps = [
        {"tap_in_time": f"2023-04-0{day} 08:00", "pay_card_id": "other"}
        for day in (2, 3, 7)
    ]
    first_batch_df = taps(
        *({"tap_in_time": time} for time in hourly_tap_times), *other_card_taps
    )
    merge_legs(
        journeys_table, single_leg_journeys(stage_transactions(first_batch_df)), 0
    )
    with mock.patch.object(
        journeys_table, "read", wraps=journeys_table.read
    ) as read_spy:
        merge_legs(
            journeys_table,
            single_leg_journeys(
                stage_transactions(taps({"tap_in_time": "2023-04-04 00:30"}))
            ),
            1,
        )
    read_spy.assert_called_once_with({"2023-04-01", "2023-04-04"})
    assert sorted(values(journeys_table.read(), "legs")) == [1, 1, 1, 73]


def test_delivery_deduplication_reads_only_matching_range_partitions(warehouse, table):
    deliveries_table = warehouse.table(FEED_DELIVERIES, partition_by="delivery_range")
    append_new_deliveries(
        deliveries_table,
        table("delivery_no bigint", *(n * DELIVERIES_PER_RANGE for n in range(4))),
        0,
    )
    with mock.patch.object(
        deliveries_table, "read", wraps=deliveries_table.read
    ) as read_spy:
        append_new_deliveries(
            deliveries_table,
            table("delivery_no bigint", 0, 3 * DELIVERIES_PER_RANGE + 1),
            1,
        )
    read_spy.assert_called_once_with({"0", "3"})
    assert deliveries_table.read().count() == 5


def test_stream_rejects_existing_table_without_checkpoint(spark, warehouse, odd_dir):
    warehouse.store(CARD_JOURNEYS, spark.range(1))
    stream = read_parquet_stream(
        spark, table_path(odd_dir, "taps"), DECLARED_TABLES["taps"]
    )
    with pytest.raises(ValueError, match="no saved progress"):
        start_card_journeys(stream, warehouse)


def test_stream_picks_up_input_dir_created_after_start(
    spark, warehouse, odd_dir, tmp_path
):
    source_table = pq.read_table(table_path(odd_dir, "taps"))
    input_dir = tmp_path / "inbox"
    stream = read_parquet_stream(spark, str(input_dir), DECLARED_TABLES["taps"])
    query = start_load_quality(stream, warehouse, interval="200 milliseconds")
    try:
        input_dir.mkdir()
        for file_count in (1, 2):
            pq.write_table(source_table, tmp_path / "upload")
            (tmp_path / "upload").rename(input_dir / f"{file_count}.parquet")
            # Wait twice: the first call may return after a poll that started before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert sum(
                values(warehouse.read(LIVE_LOAD_QUALITY), "row_count")
            ) == file_count * len(source_table)
    finally:
        query.stop()
