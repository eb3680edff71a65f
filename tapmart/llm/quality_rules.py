"""Document quality filtering based on word statistics and per-host boilerplate lines.

Words are split on ASCII whitespace and lines on ``\\n``. Line counting shuffles only hashes and uses partial
aggregation, so a host that dominates the corpus is still distributed across all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_list, struct

from tapmart.functions.expressions import quoted
from tapmart.llm.corpus import document_key, unused_column_name, text_bytes, with_fields
from tapmart.llm.hashing import WHITESPACE_TABLE, WHITESPACE, Words, window_hashes
from tapmart.llm.workers import make_text_udf
from tapmart.operators.lookup import lookup_join
from tapmart.runtime import materialize, scratch_tables

_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW_WORDS = 5
_SPACE_AND_CONTINUATION_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))
_NORMALISATION_TABLE = bytes.maketrans(b"123456789", b"0" * 9).lower()

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_removed_lines",
    "n_words_left",
)
_METRICS_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _COUNT_COLUMNS), "remainder binary"]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate and rejecting documents. Percentages are integers."""

    # A document fails the base checks if it has too few words, or too many in repeated five-word windows.
    min_words: int = 10
    max_repeat_percent: int = 20
    # A line is boilerplate if its document frequency within the host exceeds both limits.
    max_line_documents: int = 5
    max_line_percent: int = 1
    # A document is marked ``depleted`` if boilerplate removal takes it below ``min_words`` or this share of its words.
    min_left_percent: int = 25


def apply_quality_rules(
    docs: DataFrame,
    limits: QualityThresholds = QualityThresholds(),
    host: str = "source",
) -> DataFrame:
    """Remove each host's boilerplate lines from ``text`` and flag documents that pass the quality checks as ``kept``.

    Line comparison lowercases A-Z, treats all digits as equal and ignores whitespace. Blank lines are preserved. Adds:

    - from the input text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``),
      ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in five-word windows
      that occur more than once in the text) and ``base_failed``;
    - from boilerplate removal: ``n_removed_lines``, ``n_words_left`` and ``depleted``;
    - ``kept``, which is true when both ``base_failed`` and ``depleted`` are false.

    Null text stays null and fails like empty text. Null hosts are grouped as one host. Duplicate rows count as one
    document and each receives the result. Texts are never truncated, and empty input produces empty output.
    """
    host_key = struct(col(quoted(host)).cast("string").alias("name"))
    key_col, hashes_col, metrics_col = (
        unused_column_name(docs, name) for name in ("host", "boilerplate", "measured")
    )
    boilerplate = _find_boilerplate(docs, host_key, limits).toDF(key_col, hashes_col)
    metrics_udf = make_text_udf(docs.sparkSession, _measure_texts, _METRICS_SCHEMA)
    metrics_df = with_fields(
        lookup_join(docs.select("*", host_key.alias(key_col)), boilerplate, key_col),
        struct(metrics_udf(text_bytes(), hashes_col).alias(metrics_col)),
    )
    return with_fields(
        metrics_df, _apply_quality_thresholds(col(metrics_col), limits)
    ).drop(key_col, hashes_col, metrics_col)


def _find_boilerplate(
    docs: DataFrame, host: Column, limits: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line hashes for each host.

    The size of each list is bounded by the host's mean lines per document divided by ``max_line_percent / 100``.
    """
    line_hashes_udf = make_text_udf(
        docs.sparkSession, _distinct_line_hashes, "array<long>"
    )
    with scratch_tables(docs.sparkSession, "line-counts") as keep:
        line_counts = keep(
            docs.select(
                document_key().alias("key"),
                host.alias("host"),
                line_hashes_udf(text_bytes()).alias("lines"),
            )
            .distinct()
            # Append a null sentinel line to every document; its count is the number of documents in the host.
            .selectExpr("host", "explode(array_append(lines, bigint(NULL))) AS line")
            .groupBy("host", "line")
            .count()
            .filter(col("count") > limits.max_line_documents)
        )
        host_doc_counts = line_counts.filter("line IS NULL").selectExpr(
            "host", "count AS documents"
        )
        return materialize(
            lookup_join(line_counts.filter("line IS NOT NULL"), host_doc_counts, "host")
            .filter(100 * col("count") > limits.max_line_percent * col("documents"))
            .groupBy("host")
            .agg(collect_list("line"))
        )


def _apply_quality_thresholds(metrics: Column, limits: QualityThresholds) -> Column:
    n_words = metrics["n_words"]
    n_left = metrics["n_words_left"]
    failed = (n_words < limits.min_words) | (
        100 * metrics["n_repeat_words"] > limits.max_repeat_percent * n_words
    )
    depleted = (n_left < n_words) & (
        (n_left < limits.min_words) | (100 * n_left < limits.min_left_percent * n_words)
    )
    return struct(
        coalesce(metrics["remainder"].cast("string"), col("text").cast("string")).alias(
            "text"
        ),
        *(metrics[name].alias(name) for name in _COUNT_COLUMNS),
        failed.alias("base_failed"),
        depleted.alias("depleted"),
        (~failed & ~depleted).alias("kept"),
    )


def _line_hash(line: bytes) -> int | None:
    normalised = line.translate(_NORMALISATION_TABLE, WHITESPACE)
    return xxhash.xxh3_64_intdigest(normalised) - 2**63 if normalised else None


def _distinct_line_hashes(texts: list[bytes]) -> list[list[int]]:
    return [sorted(set(map(_line_hash, text.split(b"\n"))) - {None}) for text in texts]


def _measure_texts(texts: list[bytes], boilerplate: list[list[int] | None]) -> zip:
    words = Words.of(texts, WHITESPACE_TABLE)
    windows = window_hashes(words.hashes, _REPEAT_WINDOW_WORDS)
    rows = []
    for text, boilerplate_hashes, (start, end) in zip(
        texts, boilerplate, words.ranges()
    ):
        lines, boilerplate_hashes = text.split(b"\n"), set(boilerplate_hashes or ())
        non_blank_lines = [line for line in lines if line and not line.isspace()]
        removal_mask = (
            [_line_hash(line) in boilerplate_hashes for line in lines]
            if boilerplate_hashes
            else []
        )
        removed = [line for line, is_removed in zip(lines, removal_mask) if is_removed]
        rows.append(
            (
                end - start,
                len(text.translate(None, _SPACE_AND_CONTINUATION_BYTES)),
                sum(text.count(symbol) for symbol in _SYMBOLS if symbol in text),
                len(non_blank_lines) - len(set(non_blank_lines)),
                _count_repeated_words(
                    windows[start : max(end - _REPEAT_WINDOW_WORDS + 1, start)]
                ),
                len(removed),
                end - start - sum(len(line.split()) for line in removed),
                (
                    b"\n".join(
                        line
                        for line, is_removed in zip(lines, removal_mask)
                        if not is_removed
                    )
                    if removed
                    else None
                ),
            )
        )
    return zip(*rows)


def _count_repeated_words(hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(
        duplicates.take(np.searchsorted(duplicates, hashes), mode="clip") == hashes
    )
    return _REPEAT_WINDOW_WORDS + int(
        np.minimum(np.diff(starts), _REPEAT_WINDOW_WORDS).sum()
    )
