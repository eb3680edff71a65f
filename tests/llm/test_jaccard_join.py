"""Tests for pigeonhole signatures and the exact Jaccard similarity join that uses them."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tapmart.llm import queries
from tapmart.llm.hashing import mix64
from tapmart.llm.jaccard_join import similar_pairs, assign_similarity_components
from tapmart.llm.segments import SegmentScheme
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_results,
    make_edge_case_documents,
    replace_random_words,
    create_documents_df,
    texts_to_documents,
    generate_text,
)

RESULT_COLUMNS = "doc_id n_shingles component_id"


def generate_similar_sets(
    rng: random.Random, count: int, max_initial_size: int
) -> list[frozenset[int]]:
    """Generate sets, mostly as small mutations of earlier ones, so that many pairs fall near any threshold."""
    sets: list[frozenset[int]] = []
    while len(sets) < count:
        if sets and rng.random() < 0.85:
            base_tokens = sorted(rng.choice(sets))
            sampled_tokens = rng.sample(
                base_tokens, len(base_tokens) - rng.randint(0, len(base_tokens) // 4)
            )
            sets.append(
                frozenset(
                    sampled_tokens
                    + rng.sample(
                        range(3_000), rng.randint(0, 1 + len(base_tokens) // 4)
                    )
                )
            )
        else:
            sets.append(
                frozenset(rng.sample(range(3_000), rng.randint(1, max_initial_size)))
            )
    return sets


@pytest.mark.parametrize(
    "threshold",
    [Fraction(3, 10), Fraction(1, 2), Fraction(3, 4), Fraction(9, 10), Fraction(1)],
)
@pytest.mark.parametrize("crowd", [0, 3, 8, 20, 1_000])
def test_every_similar_pair_shares_a_signature(threshold, crowd):
    sets = sorted(generate_similar_sets(random.Random(3), 500, 40), key=len)
    scheme = SegmentScheme(threshold, crowd)
    doc_frequencies = Counter(itertools.chain.from_iterable(sets))
    signature_inputs = [
        (
            mix64(np.array(list(tokens), np.uint64) + 1),
            np.array([doc_frequencies[token] - 1 for token in tokens]),
        )
        for tokens in sets
    ]
    index_signatures, probe_signatures = (
        [set(signature_fn(*args).tolist()) for args in signature_inputs]
        for signature_fn in (scheme.indexed, scheme.probed)
    )
    overlapping_pairs = (
        (a, b)
        for a, b in itertools.combinations(range(len(sets)), 2)
        if not sets[a].isdisjoint(sets[b])
    )
    expected_pairs = [
        (a, b)
        for a, b in overlapping_pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    assert len(expected_pairs) > 10
    assert [
        (a, b)
        for a, b in expected_pairs
        if index_signatures[a].isdisjoint(probe_signatures[b])
    ] == []


def test_probes_skip_high_frequency_segments():
    scheme = SegmentScheme(Fraction(3, 4), crowd=60_000)
    other_doc_counts = np.array([50_000] * 60 + [1] * 140)
    left_hashes, right_hashes = (
        mix64(np.array([*range(1, 61), *range(start, start + 140)], np.uint64))
        for start in (1_000, 2_000)
    )
    assert set(scheme.indexed(left_hashes, other_doc_counts)) & set(
        scheme.indexed(right_hashes, other_doc_counts)
    )
    assert not set(scheme.probed(left_hashes, other_doc_counts)) & set(
        scheme.indexed(right_hashes, other_doc_counts)
    )


def test_sets_sharing_only_high_frequency_shingles_are_not_candidates():
    other_doc_counts = np.array([50_000] * 160 + [1] * 40)
    left_hashes, right_hashes = (
        mix64(np.array([*range(1, 161), *range(start, start + 40)], np.uint64))
        for start in (1_000, 2_000)
    )
    for frequency_cutoff, is_candidate in [(60_000, True), (64, False)]:
        scheme = SegmentScheme(Fraction(3, 4), frequency_cutoff)
        assert (
            bool(
                set(scheme.probed(left_hashes, other_doc_counts))
                & set(scheme.indexed(right_hashes, other_doc_counts))
            )
            == is_candidate
        )


def test_handles_edge_cases_and_many_near_duplicates_with_small_cells(
    spark, tight_limits, configure
):
    configure({"spark.tapmart.cellShingles": 2_000, "spark.tapmart.blockBytes": 30_000})
    rng = random.Random(5)
    original = generate_text(rng, 70)
    words = generate_text(rng, 12).split()
    near_duplicates = [
        replace_random_words(rng, original, rng.choice([1, 1, 2, 3]))
        for _ in range(250)
    ]
    # A Jaccard similarity of 6/8 exactly meets the threshold, while 5/7 falls below it.
    boundary_texts = [
        " ".join(part)
        for part in (words, words[:10], words[::-1][:11], words[::-1][:9])
    ]
    rows = make_edge_case_documents() + [
        (1_000 + index, text, "a")
        for index, text in enumerate(boundary_texts + near_duplicates)
    ]
    expected = brute_force.jaccard_classes(rows)
    assert [row[2] for row in expected[-254:-250]] == [1_000, 1_000, 1_002, 1_003]
    assert_results(
        assign_similarity_components(
            create_documents_df(spark, rows, ["Component_Id"])
        ),
        RESULT_COLUMNS,
        expected,
    )


def test_components_include_transitive_matches(spark):
    rows = texts_to_documents(
        *(
            " ".join(map(str, tokens))
            for tokens in generate_similar_sets(random.Random(7), 900, 25)
        )
    )
    assert_results(
        assign_similarity_components(create_documents_df(spark, rows), 0.75, 1),
        RESULT_COLUMNS,
        brute_force.jaccard_classes(rows, width=1),
    )


def test_join_returns_all_similar_pairs_of_distinct_texts(spark):
    texts = [
        " ".join(map(str, sorted(tokens)))
        for tokens in generate_similar_sets(random.Random(9), 300, 25)
    ]
    join_result = similar_pairs(
        create_documents_df(spark, texts_to_documents(*texts)), 0.6, 1
    )
    reference_pairs = brute_force.find_similar_pairs(texts, Fraction(3, 5), 1)
    assert_rows_equal(
        join_result.pairs,
        [
            pair
            for pair in reference_pairs
            if all(texts.index(texts[doc_id]) == doc_id for doc_id in pair[:2])
        ],
    )
    assert_results(
        join_result.members,
        "doc_id representative_id",
        enumerate(map(texts.index, texts)),
    )


def test_handles_empty_input(spark):
    assert_results(
        assign_similarity_components(create_documents_df(spark, [])), RESULT_COLUMNS, []
    )


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.jaccard_classes(spark, small_dir),
        queries.corpus_sql("jaccard_classes"),
        small_dir,
    )
