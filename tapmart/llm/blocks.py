"""Corpus-wide occurrence counts for the fingerprints of each distinct text.

One row per fingerprint would shuffle many times the size of the corpus. Instead, exact duplicates are removed, the
remaining texts are hash-partitioned into blocks, and the counts are exchanged as packed arrays:

1. Each block pre-aggregates its fingerprint counts and sends them, six bytes per entry, to hash-range buckets.
2. Each bucket sums the partial counts and returns totals only for fingerprints that occur more than once.
3. Each block is cogrouped with its responses, without shuffling the texts a second time.

A fingerprint contributes at most one entry per block to its bucket, however many documents share it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from tapmart.functions.expressions import exprs
from tapmart.limits import IntSetting
from tapmart.llm.corpus import document_key, text_bytes
from tapmart.llm.hashing import run_starts
from tapmart.llm.workers import (
    arrow_schema,
    chunk_slices,
    pack_rows,
    prepare_workers,
    unpack_rows,
)

# Target text size per block, and the approximate packed size of a bucket. Raise it to 64 MB for tens of terabytes.
BLOCK_BYTES = IntSetting("spark.tapmart.blockBytes", 4 * 2**20)

MAX_OCCURRENCE_COUNT = 2**16 - 1

_MESSAGE_SCHEMA = "block long, bucket long, marks binary, counts binary"
_TAG_BYTES = 4


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, used to identify exact duplicates."""
    return unhex(sha2(text_bytes(), 256))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return one row per ``digest``: its first document's ``place`` and ``text_hash``, ``n_bytes`` and ``text_id``.

    Materialize the result before using it, since ``text_id`` is unique but non-deterministic across evaluations.
    """
    return (
        docs.select(
            text_digest().alias("digest"),
            document_key().alias("key"),
            length(text_bytes()).alias("size"),
        )
        .groupBy("digest")
        .agg(
            *exprs(
                "min(key.place) AS place",
                "min(key.text_hash) AS text_hash",
                "bigint(min(size)) AS n_bytes",
            )
        )
        .withColumn("text_id", monotonically_increasing_id())
    )


@dataclass(frozen=True)
class Block:
    """A partition of distinct texts, with their :func:`distinct_texts` rows and corpus-wide fingerprint counts."""

    texts: list[bytes]
    rows: pa.Table
    _buckets: int
    _repeated: pa.Array
    _counts: np.ndarray

    def chunks(self) -> list[slice]:
        """Return slices of ``texts`` that are small enough for vectorized processing."""
        return _text_chunk_slices(self.texts)

    def occurrences(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's count, capped at ``MAX_OCCURRENCE_COUNT``. Hash collisions can only overcount."""
        indices = pc.index_in(
            _bucket_addresses(fingerprints, self._buckets), self._repeated
        )
        return np.append(self._counts, 1)[indices.fill_null(-1).to_numpy()]


def map_with_occurrences(
    docs: DataFrame,
    texts: DataFrame,
    fingerprint_fn: Callable[[list[bytes]], np.ndarray],
    fingerprints_per_byte: float,
    map_fn: Callable[[Block], list[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block of the materialized :func:`distinct_texts` and return the resulting rows.

    ``fingerprint_fn`` returns the hashes to count for a list of texts. ``fingerprints_per_byte`` is an estimate used
    only to size the buckets. The result is independent of row order, so task retries produce identical output.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    size_in_blocks = texts.selectExpr("coalesce(sum(n_bytes + 100), 0)").first()[
        0
    ] / BLOCK_BYTES.of(spark)
    parallelism = spark.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(size_in_blocks), 2 * parallelism)
    num_buckets = max(
        math.ceil(size_in_blocks * fingerprints_per_byte * _TAG_BYTES), parallelism
    )

    block_id = pmod(xxhash64("place", "text_hash"), lit(num_blocks)).alias("block")
    keyed_docs = docs.select(
        document_key().alias("key"), text_bytes().alias("text")
    ).select("key.*", "text")
    docs_by_block = keyed_docs.select("*", block_id).groupBy("block")
    members = texts.select("place", "text_hash", "text_id", block_id)
    row_type = pa.struct(arrow_schema(schema))

    def count_block_fingerprints(block_docs: pa.Table, text_rows: pa.Table) -> pa.Table:
        block_texts = _extract_texts(block_docs, text_rows)
        fingerprints = np.concatenate(
            [
                fingerprint_fn(block_texts[chunk])
                for chunk in _text_chunk_slices(block_texts)
            ]
        )
        return _build_count_requests(
            block_docs["block"][0].as_py(), _bucket_addresses(fingerprints, num_buckets)
        )

    def map_block(block_docs: pa.Table, inputs: pa.Table) -> pa.Table:
        text_rows = inputs.filter(inputs["text_id"].is_valid())
        responses = inputs.filter(inputs["bucket"].is_valid())
        tags, offsets = unpack_rows(responses["marks"], "<u4")
        repeated = (
            np.repeat(
                responses["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
            )
            << 32
            | tags
        )
        counts, _ = unpack_rows(responses["counts"], "<u2")
        results = map_fn(
            Block(
                _extract_texts(block_docs, text_rows),
                text_rows,
                num_buckets,
                pa.array(repeated),
                counts,
            )
        )
        return pa.Table.from_struct_array(pa.array(results, row_type))

    requests = docs_by_block.cogroup(members.groupBy("block")).applyInArrow(
        count_block_fingerprints, _MESSAGE_SCHEMA
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _build_count_responses, _MESSAGE_SCHEMA
    )
    members_and_responses = members.unionByName(responses, allowMissingColumns=True)
    return docs_by_block.cogroup(members_and_responses.groupBy("block")).applyInArrow(
        map_block, schema
    )


def _text_chunk_slices(texts: list[bytes]) -> list[slice]:
    return chunk_slices(np.array([len(text) + 1 for text in texts], np.int64))


def _extract_texts(block_docs: pa.Table, text_rows: pa.Table) -> list[bytes]:
    """Look up the text for each row of ``text_rows``. The block's other documents are later duplicates."""

    def iter_keys(table: pa.Table) -> zip:
        return zip(table["place"].to_pylist(), table["text_hash"].to_pylist())

    index_by_key = {key: index for index, key in enumerate(iter_keys(block_docs))}
    return (
        block_docs["text"]
        .take(pa.array([index_by_key[key] for key in iter_keys(text_rows)], pa.int64()))
        .to_pylist()
    )


def _bucket_addresses(fingerprints: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each fingerprint's bucket id into the upper 32 bits and its tag within that bucket into the lower 32."""
    return ((fingerprints >> 32) * np.uint64(num_buckets) & 0xFFFFFFFF00000000) | (
        fingerprints & 0xFFFFFFFF
    )


def _build_count_requests(block_id: int, addresses: np.ndarray) -> pa.Table:
    addresses.sort()
    address_starts = run_starts(addresses)
    distinct = addresses[address_starts]
    counts = np.diff(address_starts, append=len(addresses))
    bucket_starts = run_starts(distinct >> 32)
    return _pack_messages(
        np.full(len(bucket_starts), block_id),
        distinct[bucket_starts] >> 32,
        distinct,
        counts,
        np.append(bucket_starts, len(distinct)),
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    tags, offsets = unpack_rows(questions["marks"], "<u4")
    counts, _ = unpack_rows(questions["counts"], "<u2")
    # Sorting tags packed with their positions is several times faster than an argsort.
    sorted_keys = np.sort(
        tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
    )
    positions = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    tag_starts = run_starts(sorted_keys >> 32)
    totals = np.empty(len(tags), np.int64)
    tag_totals = np.add.reduceat(counts[positions], tag_starts, dtype=np.int64)
    totals[positions] = np.repeat(tag_totals, np.diff(tag_starts, append=len(tags)))

    repeated = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated, offsets)
    block_ids = questions["block"].to_numpy()
    bucket_ids = questions["bucket"].to_numpy()
    return _pack_messages(
        block_ids, bucket_ids, tags[repeated], totals[repeated], offsets
    ).filter(np.diff(offsets) > 0)


def _pack_messages(
    block_ids: np.ndarray,
    bucket_ids: np.ndarray,
    tags: np.ndarray,
    counts: np.ndarray,
    offsets: np.ndarray,
) -> pa.Table:
    return pa.table(
        {
            "block": block_ids.astype(np.int64),
            "bucket": bucket_ids.astype(np.int64),
            "marks": pack_rows(tags.astype("<u4"), offsets),
            "counts": pack_rows(
                np.minimum(counts, MAX_OCCURRENCE_COUNT).astype("<u2"), offsets
            ),
        }
    )
