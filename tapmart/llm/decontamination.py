"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003). Each window's
fingerprint is its word k-gram with the minimum hash. Selection depends only on the window, so a document and a
benchmark item that share a window also share its fingerprint. Candidates are found by joining on fingerprints, and
each is extended word by word in both directions to determine the exact overlap.

A word is a sequence of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, size, struct

from tapmart.functions.expressions import exprs
from tapmart.llm.corpus import (
    document_key,
    merge_consecutive_positions,
    text_bytes,
    with_fields,
    join_results,
)
from tapmart.llm.hashing import ALPHANUMERIC_LOWER_TABLE, Words, window_hashes, winnow
from tapmart.llm.workers import make_text_udf
from tapmart.operators.lookup import lookup_join
from tapmart.runtime import materialize, scratch_tables

# ``before`` holds the words preceding the fingerprint, reversed, and ``onward`` the words starting at its first word.
# Both extend only as far as a window containing the fingerprint could.
_FINGERPRINT_SCHEMA = """n_words long, fingerprints array<struct<
    fingerprint: long, width: int, position: int, before: array<binary>, onward: array<binary>>>"""

_PREFILTER_BITS_PER_FINGERPRINT = 4096
_MAX_PREFILTER_BITS = 2**28


def find_benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Flag the words in each document that are part of a match with a benchmark window.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an item, or the
    entire item if it is shorter. Adds ``n_words``, ``n_hit``, ``hit_spans`` (maximal word spans, zero-based and
    end-exclusive), ``item_ids`` (sorted and distinct) and ``contaminated``.

    Null and empty texts in either input have no words. Items with a null id flag words but are not listed.
    Duplicate documents each get the result, and duplicate items count once. Texts are never truncated. An empty
    benchmark flags nothing, and an empty corpus returns an empty DataFrame.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    spark = docs.sparkSession
    with scratch_tables(spark, "decontamination") as save_scratch:
        item_udf = make_text_udf(
            spark, partial(_item_fingerprints, window_words), _FINGERPRINT_SCHEMA
        )
        items = save_scratch(
            benchmark.select("item_id", inline(item_udf(text_bytes())["fingerprints"]))
            .selectExpr(
                "item_id",
                "fingerprint",
                "width",
                "before AS item_before",
                "onward AS item_onward",
            )
            .distinct()
        )
        widths = sorted(row.width for row in items.select("width").distinct().collect())
        prefilter = spark.sparkContext.broadcast(_build_prefilter(items))
        doc_udf = make_text_udf(
            spark,
            partial(_document_fingerprints, widths, prefilter),
            _FINGERPRINT_SCHEMA,
        )
        fingerprinted = save_scratch(
            docs.select(
                document_key().alias("key"), inline(array(doc_udf(text_bytes())))
            )
        )
        matches = _extend_matches(
            fingerprinted.select("key", inline("fingerprints")), items
        )
        overlaps = materialize(
            fingerprinted.select("key", "n_words")
            .distinct()
            .join(matches, "key", "left")
        )

    joined, result_col = join_results(docs, document_key(), overlaps)
    n_words, spans, item_ids = (
        col(result_col)[field] for field in ("n_words", "hit_spans", "item_ids")
    )
    result = struct(
        n_words.alias("n_words"),
        coalesce(col(result_col)["n_hit"], lit(0)).cast("long").alias("n_hit"),
        coalesce(spans, array()).alias("hit_spans"),
        coalesce(item_ids, array()).alias("item_ids"),
        spans.isNotNull().alias("contaminated"),
    )
    return with_fields(joined, result).drop(result_col)


def _build_prefilter(items: DataFrame) -> np.ndarray:
    """Build a bitmap (32 MB max) of benchmark fingerprints to filter out nearly all non-matches before the join."""
    num_cells = (
        min(
            max(items.count(), 1) * _PREFILTER_BITS_PER_FINGERPRINT, _MAX_PREFILTER_BITS
        )
        // 64
    )
    nonzero_cells = (
        items.groupBy(expr(f"shiftrightunsigned(fingerprint, 6) % {num_cells} AS cell"))
        .agg(expr("bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_cells, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _extend_matches(fingerprints: DataFrame, items: DataFrame) -> DataFrame:
    """Extend fingerprint matches, keep those covering a full window, and aggregate spans and item ids per document."""

    def match_length_sql(direction: str) -> str:
        equal_flags = (
            f"zip_with({direction}, item_{direction}, (own, other) -> own <=> other)"
        )
        return f"(int(array_position(array_append({equal_flags}, false), false)) - 1)"

    covered_sql = "sort_array(array_distinct(flatten(transform(spans, span -> sequence(span.start, span.end - 1)))))"
    return (
        lookup_join(fingerprints, items, ["fingerprint", "width"], "inner")
        .selectExpr(
            "*",
            f"position - {match_length_sql('before')} AS start",
            f"position + {match_length_sql('onward')} AS end",
        )
        .filter("end - start >= width")
        .groupBy("key")
        .agg(
            *exprs(
                "collect_set(struct(start, end)) AS spans",
                "sort_array(collect_set(item_id)) AS item_ids",
            )
        )
        .selectExpr("key", "item_ids", f"{covered_sql} AS covered")
        .select(
            "key",
            "item_ids",
            size("covered").alias("n_hit"),
            merge_consecutive_positions(col("covered")).alias("hit_spans"),
        )
    )


def _item_fingerprints(
    window_words: int, texts: list[bytes]
) -> tuple[np.ndarray, list[list[tuple]]]:
    words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
    widths = np.minimum(words.counts, window_words).tolist()
    fingerprints_by_text: list[list[tuple]] = [[] for _ in texts]
    for width in set(widths) - {0}:
        for text_idx, fingerprint in _winnow_fingerprints(words, width):
            if widths[text_idx] == width:
                fingerprints_by_text[text_idx].append(fingerprint)
    return words.counts, fingerprints_by_text


def _document_fingerprints(
    widths: Sequence[int], screen: Broadcast, texts: list[bytes]
) -> tuple[np.ndarray, list[list[tuple]]]:
    words = Words.of(texts, ALPHANUMERIC_LOWER_TABLE)
    fingerprints_by_text: list[list[tuple]] = [[] for _ in texts]
    for width in widths:
        for text_idx, fingerprint in _winnow_fingerprints(words, width, screen.value):
            fingerprints_by_text[text_idx].append(fingerprint)
    return words.counts, fingerprints_by_text


def _winnow_fingerprints(
    words: Words, width: int, screen: np.ndarray | None = None
) -> Iterator[tuple[int, tuple]]:
    """Yield (text index, fingerprint) pairs selected by winnowing over windows of ``width`` words."""
    ngram_size = (width + 1) // 2
    hashes = window_hashes(words.hashes, ngram_size)
    selected = winnow(hashes >> 48, width - ngram_size + 1)
    in_one_text = (
        np.arange(width, len(selected) + width)
        <= np.repeat(words.bounds[1:], words.counts)[: len(selected)]
    )
    is_selected = np.zeros(len(hashes), bool)
    is_selected[selected[in_one_text]] = True
    positions = np.flatnonzero(is_selected)
    if screen is not None:
        values = hashes[positions]
        positions = positions[
            (screen[(values >> 6) % np.uint64(len(screen))] >> (values & 63) & 1) == 1
        ]

    fingerprints = hashes[positions].view(np.int64).tolist()
    ranges = words.ranges()
    for position, text_idx, fingerprint in zip(
        positions.tolist(), words.owners(positions).tolist(), fingerprints
    ):
        start, end = ranges[text_idx]
        before = words.between(max(position + ngram_size - width, start), position)[
            ::-1
        ]
        yield text_idx, (
            fingerprint,
            width,
            position - start,
            before,
            words.between(position, min(position + width, end)),
        )
