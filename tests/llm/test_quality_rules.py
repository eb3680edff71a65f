"""Tests for quality metrics and per-host boilerplate line removal."""

from __future__ import annotations

import random

from tapmart.llm import queries
from tapmart.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_results,
    make_edge_case_documents,
    create_documents_df,
    texts_to_documents,
    generate_text,
    read_documents,
)

METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"
)


def test_metrics_match_hand_computed_values(spark):
    docs_df = create_documents_df(
        spark,
        texts_to_documents(
            "é b c d e #\n\n\né b c d e #\n|x|",
            "a b c d e f g h i j",
            "a b c d e f g h i",
            None,
        ),
    )
    expected = [
        (0, 13, 15, 4, 1, 12, True, False),
        (1, 10, 10, 0, 0, 0, False, True),
        (2, 9, 9, 0, 0, 0, True, False),
        (3, 0, 0, 0, 0, 0, True, False),
    ]
    assert_results(apply_quality_rules(docs_df), METRIC_COLUMNS, expected)


def test_removes_line_only_from_hosts_where_it_exceeds_both_thresholds(spark):
    rows = [
        (1, "Page 1 of it\nown words here", "small"),
        (2, "PAGE 2  of it\nlonely", "small"),
        (3, "page 3 of it\n\nmore own words", "small"),
        *(
            (doc_id, f"page 9 of it\n{word} {word}s", "large")
            for doc_id, word in [(4, "a"), (5, "b"), (6, "c")]
        ),
        *(
            (doc_id, f"{word} {word}s", "large")
            for doc_id, word in [(7, "d"), (8, "e"), (9, "f")]
        ),
        *[(10, "page 1 of it\npage 1 of it", "repeated")] * 3,
    ]
    thresholds = QualityThresholds(
        min_words=2, max_line_documents=2, max_line_percent=50
    )
    cleaned_rows = [
        (1, "own words here", False),
        (2, "lonely", True),
        (3, "\nmore own words", False),
    ]
    expected = cleaned_rows + [(doc_id, text, False) for doc_id, text, _ in rows[3:]]
    assert_results(
        apply_quality_rules(create_documents_df(spark, rows), thresholds),
        "doc_id text depleted",
        expected,
    )


def test_handles_edge_cases_and_skewed_host_without_broadcast(spark, tight_limits):
    rng = random.Random(8)
    footer = generate_text(rng, 45)
    skewed_rows = [
        (500 + n, f"{generate_text(rng, n % 30)}\n{footer}", None if n % 9 else "b")
        for n in range(200)
    ]
    rows = make_edge_case_documents() + skewed_rows
    assert_results(
        apply_quality_rules(create_documents_df(spark, rows, ["KEPT"])),
        f"{METRIC_COLUMNS} text",
        brute_force.quality(rows),
    )


def test_handles_empty_input(spark):
    assert_results(
        apply_quality_rules(create_documents_df(spark, [])), METRIC_COLUMNS, []
    )


def test_query_matches_reference_and_keeps_most_documents(spark, small_dir):
    expected = [row[:-1] for row in brute_force.quality(read_documents(small_dir))]
    assert sum(row[-1] for row in expected) > 0.8 * len(expected)
    assert_results(queries.quality_verdicts(spark, small_dir), METRIC_COLUMNS, expected)
