"""Tests for deduplication of repeated three-line windows."""

from __future__ import annotations

import random

import pytest

from tapmart.llm import queries
from tapmart.llm.line_dedup import remove_repeated_lines
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_results,
    make_edge_case_documents,
    create_documents_df,
    texts_to_documents,
)

RESULT_COLUMNS = "doc_id text n_lines n_removed_lines removed_lines"


def test_merges_overlapping_duplicates_and_keeps_first_occurrence(spark):
    docs_df = create_documents_df(
        spark,
        texts_to_documents("a\nb\nc\nd", "x\na\n\n b\nc\nd\ny\nb\nc", "a\nb", None, ""),
    )
    expected = [
        (0, "a\nb\nc\nd", 4, 0, []),
        (1, "x\ny\nb\nc", 9, 5, [(1, 6)]),
        (2, "a\nb", 2, 0, []),
        (3, None, 0, 0, []),
        (4, "", 0, 0, []),
    ]
    assert_results(remove_repeated_lines(docs_df), RESULT_COLUMNS, expected)


def test_handles_edge_cases_and_column_name_conflicts(spark):
    rows = make_edge_case_documents()
    assert_results(
        remove_repeated_lines(create_documents_df(spark, rows, ["N_LINES"])),
        RESULT_COLUMNS,
        brute_force.line_dedup(rows),
    )


@pytest.mark.parametrize("width", [1, 3, 4])
def test_matches_reference_on_low_cardinality_lines(spark, width):
    rng = random.Random(width)
    rows = texts_to_documents(
        *(
            "\n".join(rng.choices([*"abcde", "", " a"], k=rng.randrange(12)))
            for _ in range(120)
        )
    )
    assert_results(
        remove_repeated_lines(create_documents_df(spark, rows), width),
        RESULT_COLUMNS,
        brute_force.line_dedup(rows, width),
    )


def test_handles_empty_input(spark):
    assert_results(
        remove_repeated_lines(create_documents_df(spark, [])), RESULT_COLUMNS, []
    )


def test_query_matches_reference_sql_without_python_udfs(spark, small_dir):
    result_df = queries.line_dedup(spark, small_dir)
    assert not any(
        node in get_physical_plan(result_df) for node in ("Python", "Arrow", "Pandas")
    )
    assert_matches_sql(result_df, queries.corpus_sql("line_dedup"), small_dir)
