"""Tests for winnowing and benchmark overlap detection."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tapmart.llm import queries
from tapmart.llm.decontamination import find_benchmark_overlap
from tapmart.llm.hashing import winnow
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_results,
    make_edge_case_documents,
    create_documents_df,
    texts_to_documents,
)

RESULT_COLUMNS = "doc_id n_words n_hit hit_spans item_ids"
ITEMS_SCHEMA = "item_id bigint, text string"


@pytest.mark.parametrize("width", [1, 6, 61])
def test_winnow_selects_leftmost_minimum_per_window(width):
    hashes = np.random.default_rng(1).integers(0, 50, 140_000)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
    assert (
        winnow(hashes, width) == windows.argmin(axis=1) + np.arange(len(windows))
    ).all()


def test_match_requires_ten_words_or_entire_short_item(spark, table):
    items_df = table(
        ITEMS_SCHEMA,
        (10, "a b c d e f g h i j k"),
        (9, "Two words"),
        (None, "nameless"),
    )
    docs_df = create_documents_df(
        spark,
        texts_to_documents(
            "x A,b;c d-e f_g h\ni j! two words", "b c d e f g h i j", "two", "nameless"
        ),
    )
    expected = [
        (0, 13, 12, [(1, 13)], [9, 10]),
        (1, 9, 0, [], []),
        (2, 1, 0, [], []),
        (3, 1, 1, [(0, 1)], []),
    ]
    assert_results(find_benchmark_overlap(docs_df, items_df), RESULT_COLUMNS, expected)


def test_handles_edge_cases_and_varied_item_lengths_without_broadcast(
    spark, table, tight_limits
):
    rng = random.Random(3)
    rows = make_edge_case_documents()
    rows += [
        (500 + n, " ".join(rng.choices("pqrs", k=rng.randrange(200))), "a")
        for n in range(150)
    ]
    items = [(n, " ".join(rng.choices("pqrs", k=n // 2))) for n in range(6, 90)]
    items += [
        (1, None),
        (2, ""),
        (3, "ONE"),
        (3, "ONE"),
        (4, rows[12][1][100:700]),
        (5, "ab " * 40),
    ]
    result_df = find_benchmark_overlap(
        create_documents_df(spark, rows, ["n_hit"]), table(ITEMS_SCHEMA, *items)
    )
    assert_results(
        result_df, RESULT_COLUMNS, brute_force.benchmark_overlap(rows, items)
    )


def test_handles_empty_documents_or_benchmark(spark, table):
    assert_results(
        find_benchmark_overlap(
            create_documents_df(spark, []), table(ITEMS_SCHEMA, (1, "a b"))
        ),
        RESULT_COLUMNS,
        [],
    )
    assert_results(
        find_benchmark_overlap(
            create_documents_df(spark, texts_to_documents("a b")), table(ITEMS_SCHEMA)
        ),
        RESULT_COLUMNS,
        [(0, 2, 0, [], [])],
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, small_dir),
        queries.corpus_sql("benchmark_overlap"),
        small_dir,
    )
