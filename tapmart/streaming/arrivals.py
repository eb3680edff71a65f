"""Read files as a stream and write streams to the warehouse."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapmart.sources.locations import Location
from tapmart.sources.schemas import to_ddl
from tapmart.sources.tables import Warehouse

_PROGRESS = "_progress"

# PySpark initializes foreachBatch callbacks lazily, and that initialization is not thread-safe.
_callback_lock = threading.Lock()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    fields: Mapping[str, str],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream with an explicit schema.

    Files must be added atomically, for example by a rename. A backlog is processed in micro-batches of
    ``batch_bytes``, which defaults to 1 GiB per core.
    """
    # The file source only accepts a single file, or a directory that does not exist yet, if given as a glob.
    parent_dir, separator, name = str(path).rstrip("/").rpartition("/")
    glob = parent_dir + separator + "{" + name + "}"
    max_bytes = batch_bytes or spark.sparkContext.defaultParallelism * 2**30
    return (
        spark.readStream.schema(to_ddl(fields))
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(glob)
    )


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``process_batch``, which must be idempotent per batch ID.

    The query triggers every ``interval`` or, without one, processes the available data and stops. Its checkpoint
    is stored in the target table's directory, so a restart resumes where it left off. Apply filters and projections
    to ``stream`` itself, because nothing in ``process_batch`` is pushed down to the file scan.
    """
    location = Location(warehouse.spark, f"{warehouse.path}/{table_name}")
    if warehouse.table(table_name).exists() and not location.matches(_PROGRESS):
        # Without a checkpoint, batch IDs would restart and new batches would be skipped as already committed.
        raise ValueError(
            f"The table at {location.path} has no saved progress; stream into a new warehouse instead."
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _callback_lock:
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(
        outputMode=output_mode, checkpointLocation=f"{location.path}/{_PROGRESS}"
    )
