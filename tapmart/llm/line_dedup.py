"""Deduplicate multi-line passages across a corpus using only built-in Spark functions.

Only hashes and positions are shuffled to find duplicates. Each window is reduced to its first occurrence, with
map-side aggregation, and the indices of those first occurrences are joined back to their documents. The window hash
is never a join key, so a passage shared by every document does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tapmart.llm.corpus import (
    document_key,
    merge_consecutive_positions,
    stored_key,
    text_or_empty,
    with_fields,
    join_results,
)

_TRIM_CHARS = " \t\r\x0b\x0c"


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove from ``text`` every line covered by a window that also starts earlier in the corpus.

    A window is ``window_lines`` consecutive lines, split on ``\\n``, trimmed and compared by a 128-bit hash. Blank
    lines are ignored when forming windows and are removed only if they fall inside a removed window. Occurrences are
    ordered by document, then by position. Adds ``n_lines`` and ``n_removed_lines``, both including blank lines, and
    ``removed_lines``, the merged line ranges (zero-based, end-exclusive).

    Null text stays null and, like empty text, has no lines. Texts shorter than a window are unchanged. Duplicate rows
    count as one document and are not deduplicated against each other; null ids sort last. Texts are never truncated,
    and empty input produces empty output.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    windows = docs.select(
        document_key().alias("key"), _window_hashes(window_lines).alias("windows")
    )
    first_occurrences = (
        # posexplode_outer stops Spark from adding an empty-array filter that would recompute every hash.
        windows.select("key.*", posexplode_outer("windows").alias("number", "window"))
        .filter("number IS NOT NULL")
        .groupBy("window.high", "window.low")
        .agg(F.min(struct("place", "text_hash", "number")).alias("first"))
        .select("first.*")
        .groupBy("place", "text_hash")
        .agg(collect_list("number").alias("numbers"))
        .select(stored_key().alias("key"), "numbers")
    )
    joined, result_col = join_results(docs, document_key(), first_occurrences)
    first_windows = coalesce(col(result_col)["numbers"], array().cast("array<int>"))

    def deduplicate_lines(lines: Column) -> Column:
        duplicate_indices = _covered_lines(lines, first_windows, window_lines)
        return _evaluate_once(
            duplicate_indices, lambda indices: _remove_lines(lines, indices)
        )

    return with_fields(joined, _evaluate_once(_split_lines(), deduplicate_lines)).drop(
        result_col
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once per row. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), func)[0]


def _index_range(count: Column) -> Column:
    """Return the indices 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def _split_lines() -> Column:
    return when(text_or_empty() != "", split(text_or_empty(), "\n")).otherwise(
        array().cast("array<string>")
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace, checking for it first because trimming a character set is slow in Spark."""
    is_padded = lit(False)
    for character in _TRIM_CHARS:
        is_padded |= line.startswith(character) | line.endswith(character)
    return when(is_padded, btrim(line, lit(_TRIM_CHARS))).otherwise(line)


def _window_hashes(width: int) -> Column:
    def hash_all_windows(lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            window = [lines[start + offset] for offset in range(width)]
            return struct(
                xxhash64(*window).alias("high"), xxhash64(lit(1), *window).alias("low")
            )

        return transform(_index_range(size(lines) - width + 1), hash_window)

    return _evaluate_once(
        array_remove(transform(_split_lines(), _trim_line), ""), hash_all_windows
    )


def _covered_lines(lines: Column, first_windows: Column, width: int) -> Column:
    """Return the sorted indices of lines covered by any window that is not in ``first_windows``."""

    def expand_duplicate_windows(non_blank: Column) -> Column:
        duplicates = array_except(
            _index_range(size(non_blank) - width + 1), first_windows
        )
        spans = transform(
            duplicates,
            lambda window: sequence(non_blank[window], non_blank[window + width - 1]),
        )
        return array_distinct(flatten(spans))

    return _evaluate_once(
        F.filter(_index_range(size(lines)), lambda i: _trim_line(lines[i]) != ""),
        expand_duplicate_windows,
    )


def _remove_lines(lines: Column, indices: Column) -> Column:
    remaining = transform(
        array_except(_index_range(size(lines)), indices), lambda i: lines[i]
    )
    return struct(
        when(size(indices) > 0, array_join(remaining, "\n"))
        .otherwise(col("text").cast("string"))
        .alias("text"),
        size(lines).cast("long").alias("n_lines"),
        size(indices).cast("long").alias("n_removed_lines"),
        merge_consecutive_positions(indices).alias("removed_lines"),
    )
