"""Tests for jump consistent hashing, slot assignment and shard file output."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from tapmart.llm import queries
from tapmart.llm.sharding import (
    assign_shards,
    jump_hash,
    find_reassigned_rows,
    write_shards,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    assert_results,
    make_edge_case_documents,
    create_documents_df,
    read_documents,
)

KEYS = np.random.default_rng(1).integers(0, 2**64, 40_000, np.uint64)


def scalar_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_vectorized_jump_hash_matches_scalar_reference():
    for num_shards in (1, 2, 40, 100_000):
        assert jump_hash(KEYS[:500], num_shards).tolist() == [
            scalar_jump_hash(key, num_shards) for key in KEYS[:500].tolist()
        ]


def test_jump_hash_is_balanced_and_minimizes_reassignment():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 41)
    assert 850 < np.bincount(before).min() and np.bincount(before).max() < 1_150
    assert set(after[before != after]) == {40}
    assert 850 < (before != after).sum() < 1_100


def test_slots_are_contiguous_and_deterministic_with_edge_cases_and_skew(
    spark, tight_limits, configure
):
    rows = make_edge_case_documents() + [
        (None if n % 3 else 1_000 + n, str(n), "a") for n in range(600)
    ]
    assigned = assign_shards(
        create_documents_df(spark, rows, ["Shard"]), 5, tie_breakers="text"
    ).collect()
    assert len(assigned) == len(rows)
    assert len({(row.doc_id, row.shard) for row in assigned}) == len(
        {row[0] for row in rows}
    )
    assert_contiguous_slots(assigned)
    configure({"spark.sql.shuffle.partitions": 2})
    rerun_df = assign_shards(
        create_documents_df(spark, rows[::-1], ["slot"]), 5, tie_breakers="text"
    )
    assert_results(
        rerun_df,
        "doc_id text shard slot",
        [(row.doc_id, row.text, row.shard, row.slot) for row in assigned],
    )


def test_adding_shards_reassigns_rows_only_to_new_shards(spark):
    reassigned_rows = find_reassigned_rows(
        spark.range(5_000), 8, 10, key="id"
    ).collect()
    assert {row.grown_shard for row in reassigned_rows} == {8, 9}
    assert 850 < len(reassigned_rows) < 1_150


def test_shard_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(300), 3, key="id"),
        str(tmp_path / "shards"),
        rows_per_file=40,
    )
    files_by_shard = [
        sorted((tmp_path / "shards").glob(f"shard={shard}/part=*/*.parquet"))
        for shard in range(3)
    ]
    slots_by_shard = [
        [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
        for files in files_by_shard
    ]
    assert sum(map(len, slots_by_shard)) == 300 and all(
        slots == list(range(len(slots))) for slots in slots_by_shard
    )


def test_assign_shards_handles_empty_input(spark):
    assert_results(assign_shards(create_documents_df(spark, []), 4), "shard slot", [])


def test_shard_manifest_covers_all_documents(spark, small_dir):
    manifest_df = queries.shard_manifest(spark, small_dir)
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text, _ in read_documents(small_dir)
    ]
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data), "key")
        for doc_id, data in encoded_docs
    ]
    assert_rows_equal(
        manifest_df.select("doc_id", "size", "text_crc32", "law"), expected
    )
    rows = manifest_df.collect()
    assert_contiguous_slots(rows)
    assert {row.shard for row in rows} == set(range(40))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
