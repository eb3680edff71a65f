"""Tests for the five-stage corpus pipeline against the chained reference implementations."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tapmart.runtime import shared_folder
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_results,
    make_edge_case_documents,
    create_documents_df,
    read_table_rows,
    read_documents,
)

RESULT_COLUMNS = "doc_id text source n_chars token_ids round_trips"
ITEMS_SCHEMA = "item_id bigint, text string"


def after_quality(docs, items):
    return [
        (doc[0], result[-1], doc[2])
        for doc, result in zip(docs, brute_force.quality(docs))
        if result[-2]
    ]


def after_line_dedup(docs, items):
    dedup_results = zip(docs, brute_force.line_dedup(docs))
    return [
        (doc[0], result[1], doc[2])
        for doc, result in dedup_results
        if not result[3] or brute_force.split_words(result[1])
    ]


def after_near_duplicates(docs, items):
    representatives = brute_force.find_component_representatives(docs)
    return [doc for doc in dict.fromkeys(docs) if representatives[doc[:2]] == doc[:2]]


def after_decontamination(docs, items):
    return [
        doc
        for doc, overlap in zip(docs, brute_force.benchmark_overlap(docs, items))
        if not overlap[2]
    ]


FILTERS = [
    after_quality,
    after_line_dedup,
    after_near_duplicates,
    after_decontamination,
]


def test_pipeline_drops_documents_at_each_filter_and_cleans_up_temp_tables(
    spark, small_dir
):
    docs, items = read_documents(small_dir), read_table_rows(
        small_dir, "benchmark", "item_id", "text"
    )
    for apply_filter in FILTERS:
        input_count, docs = len(docs), apply_filter(docs, items)
        assert 0.8 * input_count < len(docs) < input_count
    expected = [
        (
            *doc,
            len(doc[1]),
            brute_force.library_encoding().encode_ordinary(doc[1]),
            True,
        )
        for doc in docs
    ]
    assert_results(corpus_pipeline.run(spark, small_dir), RESULT_COLUMNS, expected)
    assert list(Path(shared_folder(spark)).glob("*/step-*")) == []


@pytest.mark.parametrize("number", range(len(FILTERS)))
def test_each_filter_handles_edge_cases_and_preserves_schema(
    spark, table, tmp_path, number
):
    rows = make_edge_case_documents()
    items = [(1, "one two"), (2, None)]
    table(ITEMS_SCHEMA, *items).write.parquet(str(tmp_path / "benchmark.parquet"))
    conflicting_columns = ["kept", "n_removed_lines", "n_shingles", "contaminated"]
    docs_df = create_documents_df(spark, rows, conflicting_columns).withColumn(
        "n_chars", length("text").cast("long")
    )
    filtered_df = corpus_pipeline.STAGES[number][1](spark, docs_df, str(tmp_path))
    assert filtered_df.dtypes == docs_df.dtypes
    expected = [
        (*doc, None if doc[1] is None else len(doc[1]), *conflicting_columns)
        for doc in FILTERS[number](rows, items)
    ]
    assert_results(
        filtered_df,
        " ".join(["doc_id text source n_chars", *conflicting_columns]),
        expected,
    )


def test_encode_stage_handles_edge_cases(spark):
    rows = make_edge_case_documents()
    encoded_df = corpus_pipeline.encode(
        spark, create_documents_df(spark, rows, ["round_trips"]), ""
    )
    assert_results(encoded_df, "doc_id round_trips", [(row[0], True) for row in rows])


def test_handles_empty_input(spark, table, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    table(ITEMS_SCHEMA).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert_results(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")),
        "doc_id token_ids",
        [],
    )
