"""Tests for longest previous factors and byte-level substring deduplication."""

from __future__ import annotations

import os.path
import random

import numpy as np
import pytest

from tapmart.llm import queries
from tapmart.llm.substring_dedup import remove_repeated_substrings
from tapmart.llm.suffixes import longest_previous_factors
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_results,
    make_edge_case_documents,
    create_documents_df,
    texts_to_documents,
    generate_text,
    read_documents,
)

RESULT_COLUMNS = "doc_id n_bytes n_removed removed_spans kept_bytes"


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\x01\xff"])
def test_longest_previous_factors_match_brute_force(alphabet):
    rng, depth = random.Random(2), 7
    data = bytes(rng.choices(alphabet, k=160))
    prefixes = [data[start : start + depth] for start in range(150)]
    positions = rng.sample(range(150), 150)
    expected = [
        max(
            (
                len(os.path.commonprefix([prefix, other]))
                for other, other_pos in zip(prefixes, positions)
                if other_pos < pos
            ),
            default=0,
        )
        for prefix, pos in zip(prefixes, positions)
    ]
    factors = longest_previous_factors(
        np.frombuffer(data, np.uint8), np.arange(150), np.array(positions), depth
    )
    assert factors.tolist() == expected


def test_removes_later_and_overlapping_repeats_without_spanning_document_boundaries(
    spark,
):
    docs_df = create_documents_df(
        spark,
        texts_to_documents(
            "abcdefg", "xbcdefy", "zzzzzzz", "hij", "klm", "hijklm", "abcd"
        ),
    )
    expected = [
        (0, b"abcdefg"),
        (1, b"xy"),
        (2, b"z"),
        (3, b"hij"),
        (4, b"klm"),
        (5, b"hijklm"),
        (6, b"abcd"),
    ]
    assert_results(
        remove_repeated_substrings(docs_df, 5), "doc_id kept_bytes", expected
    )


def test_dedup_handles_edge_cases_and_skew_from_frequent_phrase(
    spark, tight_limits, configure
):
    configure({"spark.tapmart.groupSnippets": 60, "spark.tapmart.blockBytes": 30_000})
    rng = random.Random(4)
    phrase = "".join(rng.choices("klmnop ", k=97))
    rows = make_edge_case_documents() + [
        (1_000 + n, generate_text(rng, 4) + phrase + generate_text(rng, 4), "a")
        for n in range(300)
    ]
    result_df = remove_repeated_substrings(
        create_documents_df(spark, rows, ["n_bytes"])
    )
    assert_results(result_df, RESULT_COLUMNS, brute_force.substring_dedup(rows))


def test_dedup_matches_brute_force_on_binary_alphabet(spark):
    rng = random.Random(6)
    rows = texts_to_documents(
        *("".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(100))
    )
    assert_results(
        remove_repeated_substrings(create_documents_df(spark, rows), 16),
        RESULT_COLUMNS,
        brute_force.substring_dedup(rows, 16),
    )


def test_dedup_handles_empty_input(spark):
    assert_results(
        remove_repeated_substrings(create_documents_df(spark, [])), RESULT_COLUMNS, []
    )


def test_substring_dedup_query_hashes_retained_bytes(spark, tiny_dir):
    reference_rows = brute_force.substring_dedup(read_documents(tiny_dir))
    expected = [
        (*fields, len(spans), brute_force.sha256(kept_bytes))
        for *fields, spans, kept_bytes in reference_rows
    ]
    assert_rows_equal(queries.substring_dedup(spark, tiny_dir), expected)
