"""Helpers for running this package's vectorised code in Spark tasks on size-bounded chunks of text."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tapmart.runtime import scratch_folder
from tapmart.sources.locations import Location

_ARCHIVE = "tapmart-library.zip"
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20

# Sized so that the arrays built from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 2**18


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors once per application, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Location(spark, scratch_folder(spark, "library"))
    folder.create_file(_ARCHIVE, archive.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{_ARCHIVE}")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(ddl))


def chunk_slices(sizes: np.ndarray, target_size: int = CHUNK_BYTES) -> list[slice]:
    """Split items into contiguous slices, each exceeding ``target_size`` by at most the size of its last item."""
    starts = np.cumsum(sizes) - sizes
    bounds = [
        0,
        *(np.flatnonzero(np.diff(starts // target_size)) + 1).tolist(),
        len(sizes),
    ]
    return [slice(start, end) for start, end in zip(bounds, bounds[1:])]


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., object],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that takes a non-null binary column followed by any additional columns.

    ``func`` receives each argument as a list covering about ``chunk_bytes`` of text; texts are never split. It
    returns one value per text or, for a struct return type, one such sequence per field.
    """
    prepare_workers(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def to_arrow_array(values) -> pa.Array:
        if not pa.types.is_struct(arrow_type):
            return pa.array(values, arrow_type)
        columns = [
            pa.array(column, field.type)
            for column, field in zip(values, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=list(arrow_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        if not len(columns[0]):
            return pa.array([], arrow_type)
        chunks = chunk_slices(pc.binary_length(columns[0]).to_numpy() + 1, chunk_bytes)
        results = (
            func(*(column[chunk].to_pylist() for column in columns)) for chunk in chunks
        )
        return pa.concat_arrays(list(map(to_arrow_array, results)))

    return arrow_udf(process_batch, spark_type)


def pack_rows(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``bounds`` into one binary value."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_rows(rows: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary rows into flat values and row bounds. The inverse of :func:`pack_rows`."""
    values = np.frombuffer(b"".join(rows.to_pylist()), dtype)
    return (
        values,
        np.append(0, np.cumsum(pc.binary_length(rows).to_numpy(), dtype=np.int64))
        // values.itemsize,
    )
