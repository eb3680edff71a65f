"""Ordered window functions that stay parallel on very large groups or unpartitioned windows.

A standard window sorts each group in a single task. Here large groups are first split into range buckets,
the window runs per bucket, and the results are combined exactly. As in Spark's own sort, sampling only
determines the range boundaries: every row is processed, and the result does not depend on the boundaries.
The boundaries are literals in the query plan, so they are stable across task retries.

Sorting is always ascending with nulls last. Each call scans the ordering columns up to two extra times, so the
input must be deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from tapmart.functions.expressions import Names, as_names, exprs, quoted
from tapmart.limits import CHUNK_ROWS, SHUFFLE_PARTITIONS
from tapmart.runtime import materialize

_BUCKET = "_piece"
_BOUNDARY_COPY = "_borrowed"

_BUCKETS_PER_PARTITION = 8
_MAX_BUCKETS = 32_768
_SAMPLES_PER_BUCKET = 8
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def with_previous(
    rows: DataFrame, by: Names, order_by: Names, carry: Names
) -> DataFrame:
    """Add ``previous``, a struct of the previous row's ``carry`` columns (null for the first row in a group)."""
    return _with_adjacent_row(
        rows, as_names(by), as_names(order_by), as_names(carry), look_ahead=False
    )


def with_next(rows: DataFrame, by: Names, order_by: Names, carry: Names) -> DataFrame:
    """Add ``next``, a struct of the next row's ``carry`` columns (null for the last row in a group)."""
    return _with_adjacent_row(
        rows, as_names(by), as_names(order_by), as_names(carry), look_ahead=True
    )


def _with_adjacent_row(
    rows: DataFrame,
    by: list[str],
    order_by: list[str],
    carry: list[str],
    look_ahead: bool,
) -> DataFrame:
    # The carry columns act as tiebreakers, so a boundary key contains every value the adjacent row needs.
    sort_columns = [name for name in as_names([*order_by, *carry]) if name not in by]
    window_func, alias = ("lead", "next") if look_ahead else ("lag", "previous")
    adjacent_expr = f"{window_func}(struct({_column_list_sql(carry)}))"
    boundaries = _sample_range_boundaries(rows, by, sort_columns)
    if boundaries is None:
        return rows.selectExpr(
            "*",
            f"{adjacent_expr} OVER ({_window_spec_sql(by, sort_columns)}) AS {alias}",
        )

    # Each boundary is an input row. Copy it into the adjacent bucket, then drop the copy after the window.
    bucketed = boundaries.assign(rows, cut_opens_piece=look_ahead)
    boundary_rows = boundaries.as_rows(
        rows.sparkSession, 0 if look_ahead else 1
    ).withColumn(_BOUNDARY_COPY, lit(True))
    return (
        bucketed.unionByName(boundary_rows, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"{adjacent_expr} OVER ({_window_spec_sql([*by, _BUCKET], sort_columns)}) AS {alias}",
        )
        .filter(f"{_BOUNDARY_COPY} IS NULL")
        .drop(_BUCKET, _BOUNDARY_COPY)
    )


def with_range_bucket(rows: DataFrame, by: Names, order_by: Names) -> DataFrame:
    """Add ``piece``, a bucket id that splits large groups into task-sized ranges and increases in sort order."""
    boundaries = _sample_range_boundaries(rows, as_names(by), as_names(order_by))
    return (
        rows.selectExpr("*", "0 AS piece")
        if boundaries is None
        else boundaries.assign(rows).withColumnRenamed(_BUCKET, "piece")
    )


def with_running_total(
    rows: DataFrame, by: Names, order_by: Names, weight: str
) -> DataFrame:
    """Sum the non-null ``weight`` over a group's preceding rows (``weight_before``) and all rows (``weight_total``).

    The input, usually an aggregate, is materialized because it is read several times.
    """
    by = as_names(by)
    sort_columns = as_names(order_by)
    rows = materialize(rows)
    boundaries = _sample_range_boundaries(rows, by, sort_columns)
    if boundaries is None:
        return rows.selectExpr("*", *_running_total_exprs(weight, by, sort_columns))

    bucketed = boundaries.assign(rows)
    bucket_totals = bucketed.groupBy(*map(quoted, by), _BUCKET).agg(
        *exprs(f"sum({weight}) AS _own")
    )
    # Only groups that span multiple buckets need offsets, so at most two rows per boundary are broadcast.
    bucket_offsets = (
        bucket_totals.selectExpr("*", *_running_total_exprs("_own", by, [_BUCKET]))
        .filter("weight_total <> _own OR weight_before <> 0")
        .selectExpr(
            f"struct({_column_list_sql([*by, _BUCKET])}) AS _place",
            "weight_before AS _earlier",
            "weight_total - _own AS _elsewhere",
        )
    )
    return (
        bucketed.selectExpr(
            "*", *_running_total_exprs(weight, [*by, _BUCKET], sort_columns)
        )
        .join(
            broadcast(bucket_offsets),
            expr(f"_place = struct({_column_list_sql([*by, _BUCKET])})"),
            "left",
        )
        .selectExpr(
            *map(quoted, rows.columns),
            "weight_before + coalesce(_earlier, 0) AS weight_before",
            "weight_total + coalesce(_elsewhere, 0) AS weight_total",
        )
    )


def with_row_number(
    rows: DataFrame, order_by: Names, name: str = "position"
) -> DataFrame:
    """Add a consecutive global row number, starting at 1."""
    cumulative = with_running_total(rows, (), order_by, "1L")
    return cumulative.selectExpr(
        *map(quoted, rows.columns), f"weight_before + 1 AS {quoted(name)}"
    )


def _running_total_exprs(weight: str, by: list[str], order_by: list[str]) -> list[str]:
    preceding_window = f"{_window_spec_sql(by, order_by)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return [
        f"coalesce(sum({weight}) OVER ({preceding_window}), 0) AS weight_before",
        f"sum({weight}) OVER ({_window_spec_sql(by, [])}) AS weight_total",
    ]


def _window_spec_sql(by: list[str], order_by: list[str]) -> str:
    partition_clause = f"PARTITION BY {_column_list_sql(by)}" if by else ""
    order_clause = (
        "ORDER BY " + ", ".join(f"{quoted(name)} NULLS LAST" for name in order_by)
        if order_by
        else ""
    )
    return f"{partition_clause} {order_clause}"


def _column_list_sql(names: list[str]) -> str:
    return ", ".join(map(quoted, names))


def _sort_key_sql(columns: list[str]) -> str:
    """Return SQL for a struct sort key. Structs sort nulls first, so null flags are added to sort them last."""
    fields = (
        f"{quoted(name)} IS NULL AS n{i}, {quoted(name)} AS v{i}"
        for i, name in enumerate(columns)
    )
    return f"struct({', '.join(fields)})"


@dataclass(frozen=True)
class _RangeBoundaries:
    """The ordered sort keys at which groups are split into buckets.

    Keys are stored as JSON because Python types cannot represent every Spark value.
    """

    columns: list[str]
    key_type: DataType
    keys: list[str]

    def assign(self, rows: DataFrame, cut_opens_piece: bool = False) -> DataFrame:
        """Add each row's bucket id, the number of boundaries below its sort key (inclusive if ``cut_opens_piece``).

        A binary search resolves one bit of the id per step. Each step embeds only the boundaries that it
        can probe, so every boundary appears in the query plan once.
        """
        key, bucket = col("_key"), col(_BUCKET)
        rows = rows.selectExpr(
            "*", f"{_sort_key_sql(self.columns)} AS _key", f"0 AS {_BUCKET}"
        )
        for bit in reversed(range(len(self.keys).bit_length())):
            boundary = get(
                self._constant(self.keys[2**bit - 1 :: 2 ** (bit + 1)]), bucket
            )
            in_upper_half = boundary <= key if cut_opens_piece else boundary < key
            rows = rows.withColumn(
                _BUCKET, bucket * 2 + when(in_upper_half, 1).otherwise(0)
            )
        return rows.drop("_key")

    def as_rows(self, spark: SparkSession, first_bucket: int) -> DataFrame:
        """Return one row per boundary, with consecutive bucket ids starting at ``first_bucket``."""
        indexed = spark.range(1, numPartitions=1).select(
            posexplode(self._constant(self.keys))
        )
        value_exprs = (
            f"col.v{i} AS {quoted(name)}" for i, name in enumerate(self.columns)
        )
        return indexed.selectExpr(*value_exprs, f"pos + {first_bucket} AS {_BUCKET}")

    def _constant(self, keys: list[str]) -> Column:
        return from_json(
            lit(f"[{','.join(keys)}]"), ArrayType(self.key_type), _LOSSLESS_JSON_OPTIONS
        )


def _sample_range_boundaries(
    rows: DataFrame, by: list[str], order_by: list[str]
) -> _RangeBoundaries | None:
    """Sample evenly spaced boundaries within large groups. Return ``None`` if every group fits in one task."""
    spark, row_count = rows.sparkSession, rows.count()
    num_buckets = min(
        row_count // CHUNK_ROWS.of(spark),
        _BUCKETS_PER_PARTITION * SHUFFLE_PARTITIONS.of(spark),
        _MAX_BUCKETS,
    )
    if num_buckets < 2:
        return None

    sample_size = num_buckets * _SAMPLES_PER_BUCKET
    group_hash = f"xxhash64({_sort_key_sql(by)})" if by else "0"
    keyed = rows.selectExpr(
        f"{group_hash} AS group_hash", f"{_sort_key_sql([*by, *order_by])} AS key"
    )
    key_type = keyed.schema["key"].dataType
    sample = (
        keyed.sample(fraction=min(sample_size / row_count, 1.0), seed=1)
        .withColumn("text", to_json("key", _LOSSLESS_JSON_OPTIONS))
        # Keys that do not round-trip through JSON, such as invalid UTF-8, must not become boundaries.
        .filter(from_json("text", key_type, _LOSSLESS_JSON_OPTIONS) == col("key"))
        .orderBy("key")
        .limit(2 * sample_size)
        .select("group_hash", "text")
        .collect()
    )
    # Split a group only if it also spans the half bucket before the boundary.
    half_bucket = _SAMPLES_PER_BUCKET // 2
    candidates = zip(
        sample[half_bucket::_SAMPLES_PER_BUCKET],
        sample[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET],
    )
    json_keys = dict.fromkeys(
        boundary.text
        for midpoint, boundary in candidates
        if midpoint.group_hash == boundary.group_hash
    )
    return (
        _RangeBoundaries([*by, *order_by], key_type, list(json_keys))
        if json_keys
        else None
    )
