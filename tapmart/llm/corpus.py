"""Shared conventions and helpers for corpus operators: document keys and result columns.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Every operator follows these rules:

- Null text is treated as empty.
- A *document* is a distinct (id, text) pair. Duplicate rows count as one document, and each row gets its result.
  Rows with the same id but different text are separate documents.
- Documents are ordered by id, nulls last, with the text hash as a tiebreaker.
- Other columns pass through unchanged, except that a result column overwrites any input column of the same name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    pmod,
    struct,
    transform,
    xxhash64,
)

from tapmart.functions.expressions import quoted
from tapmart.limits import SHUFFLE_PARTITIONS

MAX_SORT_POSITION = 2**63 - 1

_SALTS_PER_PARTITION = 8


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Return the key that identifies and sorts documents: a struct of non-null longs ``place`` and ``text_hash``."""
    sort_position = coalesce(col("doc_id").cast("long"), lit(MAX_SORT_POSITION))
    return struct(
        sort_position.alias("place"), xxhash64(text_or_empty()).alias("text_hash")
    )


def stored_key() -> Column:
    """Rebuild the :func:`document_key` from a table that stores its two fields as columns."""
    return struct("place", "text_hash")


def as_nullable_key(key: Column) -> Column:
    """Cast a key's fields to nullable, matching the schema of a key read back from a table.

    Otherwise a join adds this cast implicitly and no longer detects that the rows are already partitioned by the key.
    """
    return key.cast("struct<place: long, text_hash: long>")


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return ``candidate``, appending underscores until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, overwriting existing columns of the same name.

    The struct is expanded with a generator, so a downstream filter on one field cannot make Spark evaluate it twice.
    """
    expanded = df.select("*", inline(array(struct_col)))
    new_cols = expanded.columns[len(df.columns) :]
    drop_col = unused_column_name(expanded, "replaced")
    return expanded.toDF(
        *(drop_col if name.lower() in new_cols else name for name in df.columns),
        *new_cols,
    ).drop(drop_col)


def join_results(
    df: DataFrame, key: Column, results: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``results`` on its ``key`` column, adding a single struct column that is null for unmatched rows.

    Returns the joined DataFrame and the name of the struct column.
    """
    result_col = unused_column_name(df, "findings")
    key_col = unused_column_name(df, "findings_key")
    values = struct(*(quoted(column) for column in results.columns if column != "key"))
    packed = results.select(col("key").alias(key_col), values.alias(result_col))
    return (
        df.select("*", key.alias(key_col)).join(packed, key_col, "left").drop(key_col),
        result_col,
    )


def propagate_to_duplicates(
    docs: DataFrame, results: DataFrame, content_col: str
) -> DataFrame:
    """Join ``results`` to all documents with the same ``content_col`` value, returning one row per ``key``.

    The join is salted to spread duplicates across all tasks, regardless of skew. Each result is replicated only for
    the salts its duplicates use, so at most once per duplicate. ``docs`` is scanned twice.
    """
    num_salts = _SALTS_PER_PARTITION * SHUFFLE_PARTITIONS.of(docs.sparkSession)
    salted_docs = docs.withColumn("salt", pmod(xxhash64("key"), lit(num_salts)))
    salted_results = (
        salted_docs.select(content_col, "salt").distinct().join(results, content_col)
    )
    return (
        salted_docs.join(salted_results, [content_col, "salt"])
        .drop(content_col, "salt")
        .distinct()
    )


def merge_consecutive_positions(positions: Column) -> Column:
    """Merge sorted, distinct integers into maximal contiguous spans with a ``start`` and an exclusive ``end``."""
    next_positions = transform(positions, lambda position: position + 1)
    starts = array_except(positions, next_positions)
    ends = array_except(next_positions, positions)
    return arrays_zip(starts, ends).cast("array<struct<start: long, end: long>>")
