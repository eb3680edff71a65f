"""Tests for segment-tree BPE merging, encoding and decoding, with tiktoken as the reference."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
import tiktoken

from tapmart.llm import queries
from tapmart.llm.byte_bpe import decode_tokens, encode_texts, parse_ranks, split_pieces
from tapmart.llm.merge_trees import PairMerger
from tapmart.llm.tokenizer_files import resolve_tokenizer_path
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.brute_force import library_encoding, packed, sha256
from tests.llm.corpora import (
    assert_results,
    make_edge_case_documents,
    create_documents_df,
    read_documents,
)

SINGLE_BYTES = {bytes([value]): value for value in range(256)}


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path(queries.BYTE_RANKS)


def test_merges_lowest_rank_first_with_leftmost_tiebreak():
    merger = PairMerger(
        SINGLE_BYTES | {b"bc": 256, b"ab": 257, b"aa": 258, b"abc": 259}
    )
    pieces = [b"aaa", b"abcab", b"aaaab"]
    expected = [[258, 97], [259, 257], [258, 97, 257]]
    assert (
        list(map(merger.merge, pieces))
        == merger.merge_together(pieces, 3)
        == list(map(packed, expected))
    )


def test_batched_merge_matches_individual_merges(ranks_path):
    rng = random.Random(1)
    merger = PairMerger(parse_ranks(Path(ranks_path).read_bytes()))
    for depth in range(1, 8):
        lengths = [2**depth - 1, *(rng.randrange(1, 2**depth) for _ in range(60))]
        pieces = [
            bytes(rng.choices(b"aaeeth n-\xc3\xa9", k=length)) for length in lengths
        ]
        assert merger.merge_together(pieces, depth) == list(map(merger.merge, pieces))


def test_edge_cases_and_random_text_match_tiktoken_and_round_trip(spark, ranks_path):
    rng = random.Random(2)
    characters = [
        *"ab'stdl    \n\t12.,é漢😀²\x1c\x85\xa0\u0301\u1680\u2003\u205f\u3000\u088f\U00011de0",
        "'re",
        "'ll",
    ]
    rows = make_edge_case_documents() + [
        (500 + n, "".join(rng.choices(characters, k=80)), "a") for n in range(400)
    ]
    decoded_df = decode_tokens(
        encode_texts(
            create_documents_df(spark, rows, ["token_ids", "Decoded"]), ranks_path
        ),
        ranks_path,
    )
    texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    expected = [
        (doc_id, library_encoding().encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_results(decoded_df, "doc_id token_ids decoded", expected)


@pytest.mark.parametrize(
    "kind, example", [(r"\p{L}", "a"), (r"\p{N}", "1"), (r"\s", "\n")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, example):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    # tiktoken encodes only text that matches its pattern, which reveals the characters it assigns to this class.
    class_encoding = tiktoken.Encoding(
        kind, pat_str=kind, mergeable_ranks=SINGLE_BYTES, special_tokens={}
    )
    same_class_chars = {
        character
        for character in characters
        if len(split_pieces(example + character)) == 1
    }
    assert (
        sorted(
            same_class_chars.symmetric_difference(
                bytes(class_encoding.encode_ordinary(characters)).decode()
            )
        )[:10]
        == []
    )


def test_invalid_token_ids_decode_to_null(spark, ranks_path):
    valid_id = library_encoding().encode_ordinary("hi")[0]
    token_arrays_sql = f"array(array({valid_id}), array(), NULL, array({valid_id}, NULL), array(-1), array({valid_id}, 99999999))"
    tokens_df = spark.range(1).selectExpr(
        f"posexplode({token_arrays_sql}) AS (doc_id, token_ids)"
    )
    expected = [
        library_encoding().decode_single_token_bytes(valid_id),
        b"",
        None,
        None,
        None,
        None,
    ]
    assert_results(
        decode_tokens(tokens_df, ranks_path), "doc_id decoded", enumerate(expected)
    )


def test_handles_empty_input(spark, ranks_path):
    assert_results(
        decode_tokens(
            encode_texts(create_documents_df(spark, []), ranks_path), ranks_path
        ),
        "doc_id",
        [],
    )


def test_downstream_filter_does_not_shuffle_or_encode_twice(
    spark, tiny_dir, ranks_path
):
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    plan = get_physical_plan(encode_texts(docs_df, ranks_path).filter("n_tokens > 100"))
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)


def test_query_hashes_token_ids_and_decoded_bytes(spark, small_dir):
    texts = [(doc_id, text or "") for doc_id, text, _ in read_documents(small_dir)]
    encoded = (
        (doc_id, library_encoding().encode_ordinary(text), text)
        for doc_id, text in texts
    )
    expected = [
        (doc_id, len(ids), sha256(packed(ids)), sha256(text.encode()))
        for doc_id, ids, text in encoded
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, small_dir), expected)
