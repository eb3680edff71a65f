"""Tests for token counts, checked against the tokenizer libraries, and the token count cache."""

from __future__ import annotations

from unittest import mock

import pytest
import sentencepiece
import tokenizers
from pyspark.sql.functions import col

from tapmart.llm import queries
from tapmart.llm.token_counts import TokenCountCache, count_tokens
from tapmart.llm.tokenizer_files import resolve_tokenizer_path
from tests.comparison import get_physical_plan
from tests.llm.corpora import (
    assert_results,
    make_edge_case_documents,
    create_documents_df,
    texts_to_documents,
    read_documents,
)

RESULT_COLUMNS = "doc_id n_bytes n_tokens over_limit"
LOWERCASING_TOKENIZER = "word_bpe_49k.json"


@pytest.fixture
def counts(spark, tmp_path):
    return TokenCountCache(spark, str(tmp_path / "counts"))


def compute_reference_counts(rows, tokenizer_name: str) -> list[tuple]:
    texts = [text or "" for _, text, _ in rows]
    if tokenizer_name.endswith(".model"):
        encoded = sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(tokenizer_name)
        ).encode(texts)
    else:
        encoded = tokenizers.Tokenizer.from_file(
            resolve_tokenizer_path(tokenizer_name)
        ).encode_batch(texts, add_special_tokens=False)
    return [
        (row[0], len(text.encode()), len(ids), len(ids) > 4096)
        for row, text, ids in zip(rows, texts, encoded)
    ]


def test_edge_case_counts_match_reference_when_tokenizers_share_cache(spark, counts):
    rows = make_edge_case_documents() + [
        (900, "<|endoftext|>", "a"),
        (901, "<|ENDOFTEXT|>", "a"),
        (902, "a▁b", "a"),
    ]
    for tokenizer_name in (
        queries.PIECE_MODEL,
        LOWERCASING_TOKENIZER,
        "byte_bpe_50k.json",
    ):
        result_df = count_tokens(
            create_documents_df(spark, rows, ["n_tokens"]),
            resolve_tokenizer_path(tokenizer_name),
            counts,
        )
        assert_results(
            result_df, RESULT_COLUMNS, compute_reference_counts(rows, tokenizer_name)
        )


def test_only_distinct_cache_misses_are_tokenized_and_appended(spark, counts, tmp_path):
    tokenizer_path = resolve_tokenizer_path(LOWERCASING_TOKENIZER)
    count_tokens(
        create_documents_df(
            spark, texts_to_documents("a cat", "A  CAT", "a cat", None, "")
        ),
        tokenizer_path,
        counts,
    )
    assert sorted(row.n_tokens for row in counts.read().collect()) == [0, 2]

    # Offset the counts to identify cache hits, and append them twice to simulate concurrent runs.
    seeded_cache = TokenCountCache(spark, str(tmp_path / "marked"))
    for _ in range(2):
        seeded_cache.append(counts.read().withColumn("n_tokens", col("n_tokens") + 100))
    result_df = count_tokens(
        create_documents_df(spark, texts_to_documents("A Cat", "a dog", "a dog")),
        tokenizer_path,
        seeded_cache,
    )
    assert_results(result_df, "doc_id n_tokens", [(0, 102), (1, 2), (2, 2)])
    assert seeded_cache.read().count() == 5


def test_uncached_texts_are_shuffled_only_once(spark, counts, tiny_dir, tight_limits):
    with mock.patch.object(counts, "append") as mock_append:
        count_tokens(
            spark.read.parquet(f"{tiny_dir}/documents.parquet"),
            resolve_tokenizer_path(queries.PIECE_MODEL),
            counts,
        )
    # Expect one exchange for the texts and one for the list of cache misses.
    assert get_physical_plan(mock_append.call_args.args[0]).count("Exchange") == 2


def test_count_tokens_handles_empty_input(spark, counts):
    assert_results(
        count_tokens(
            create_documents_df(spark, []),
            resolve_tokenizer_path(queries.PIECE_MODEL),
            counts,
        ),
        RESULT_COLUMNS,
        [],
    )


def test_token_counts_query_covers_all_documents(spark, tiny_dir):
    expected = compute_reference_counts(read_documents(tiny_dir), queries.PIECE_MODEL)
    assert_results(queries.token_counts(spark, tiny_dir), RESULT_COLUMNS, expected)
