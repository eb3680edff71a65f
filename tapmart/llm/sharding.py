"""Shard assignment using jump consistent hashing.

Based on Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm" (2014). A row's shard depends only
on its key and the shard count. Adding a shard moves a proportional share of rows to it and reassigns no others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tapmart.functions.expressions import Names, as_names, quoted
from tapmart.limits import SHUFFLE_PARTITIONS
from tapmart.llm.corpus import unused_column_name, with_fields
from tapmart.llm.workers import prepare_workers
from tapmart.operators.lookup import lookup_join
from tapmart.runtime import materialize

_RANGES_PER_PARTITION = 8
_MAX_RANGE_BITS = 14


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id for each unsigned 64-bit key."""
    shard_ids = np.zeros(len(keys), np.int32)
    active = np.arange(len(keys))
    while len(active):
        keys = keys * np.uint64(2862933555777941757) + np.uint64(1)
        targets = (
            (shard_ids[active] + 1.0) * (2.0**31 / ((keys >> 33) + 1.0))
        ).astype(np.int64)
        in_range = targets < num_shards
        active, keys = active[in_range], keys[in_range]
        shard_ids[active] = targets[in_range]
    return shard_ids


def shard_of(spark: SparkSession, key: str, num_shards: int) -> Column:
    """Return the shard id for a key column. Keys are hashed as strings, so widening their type reassigns no rows."""
    if not 1 <= num_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")
    prepare_workers(spark)

    def compute_shard_ids(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy().view(np.uint64), num_shards))

    return arrow_udf(compute_shard_ids, "int")(
        xxhash64(col(quoted(key)).cast("string"))
    )


def assign_shards(
    df: DataFrame, num_shards: int, key: str = "doc_id", tie_breakers: Names = ()
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based row number within the shard.

    Slots are ordered by a hash of the key and ``tie_breakers``, giving each shard a deterministic pseudorandom
    order. To avoid numbering a whole shard in one task, each shard is split into hash ranges that are counted and
    then numbered in parallel. The input is scanned twice, so it must be deterministic.

    Rows with equal keys share a shard, as do all rows with a null key. They get distinct slots, whose order is
    nondeterministic only if the ``tie_breakers`` are also equal. Empty input returns an empty DataFrame.
    """
    spark = df.sparkSession
    order_cols = [
        col(quoted(name)) for name in as_names([key, *as_names(tie_breakers)])
    ]
    shard = shard_of(spark, key, num_shards)
    range_bits = min(
        (
            _RANGES_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark) // num_shards + 1
        ).bit_length(),
        _MAX_RANGE_BITS,
    )
    bucket_col, offset_col, slot_col = (
        unused_column_name(df, name) for name in ("cell", "offset", "number")
    )
    hash_range = shiftright(xxhash64(*order_cols), 64 - range_bits)
    bucketed = with_fields(
        df,
        struct(
            struct(shard.alias("shard"), hash_range.alias("range")).alias(bucket_col)
        ),
    )

    cumulative_window = Window.partitionBy(f"{bucket_col}.shard").orderBy(
        f"{bucket_col}.range"
    )
    bucket_counts = bucketed.groupBy(bucket_col).count()
    offsets = materialize(
        bucket_counts.select(
            bucket_col,
            (F.sum("count").over(cumulative_window) - col("count")).alias(offset_col),
        )
    )

    bucket_window = Window.partitionBy(bucket_col).orderBy(
        xxhash64(*order_cols), *order_cols
    )
    slot = col(offset_col) + row_number().over(bucket_window) - 1
    numbered = lookup_join(bucketed, offsets, bucket_col, "inner").select(
        "*", slot.alias(slot_col)
    )
    result = struct(
        col(bucket_col)["shard"].alias("shard"), col(slot_col).alias("slot")
    )
    return with_fields(numbered, result).drop(bucket_col, offset_col, slot_col)


def find_reassigned_rows(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows reassigned by adding shards, with their ``shard`` and ``grown_shard`` (always a new shard)."""
    if new_num_shards < num_shards:
        raise ValueError("Shards can only be appended.")
    old_shard, new_shard = (
        shard_of(df.sparkSession, key, count) for count in (num_shards, new_num_shards)
    )
    return with_fields(
        df, struct(old_shard.alias("shard"), new_shard.alias("grown_shard"))
    ).filter("shard <> grown_shard")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of :func:`assign_shards` to a new folder, as ``shard=N/part=M`` Parquet files in slot order."""
    parts = with_fields(
        sharded_df, struct(expr(f"slot div {rows_per_file}").alias("part"))
    )
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)
