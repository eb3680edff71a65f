"""Exact substring deduplication using longest-previous-factor arrays.

A *window* is a substring of ``min_bytes`` bytes within one text. These steps avoid sorting the suffixes of the
whole corpus in a single task:

1. Select an *anchor* for each window: a shorter substring determined only by the window's content. Equal windows
   have equal anchors, so a window whose anchor is unique in the corpus cannot be a duplicate.
2. Merge the consecutive windows around a repeated anchor into a *snippet*. Deduplicate snippets, keeping the
   earliest.
3. Group snippets by anchor and sort each group's suffixes. A window is a first occurrence if and only if its
   longest previous factor is shorter than the window.
4. Mark all remaining windows around a repeated anchor as duplicates.

Hashes only select candidates. Equality is always checked on the bytes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tapmart.limits import IntSetting
from tapmart.llm.blocks import Block, distinct_texts, map_with_occurrences
from tapmart.llm.corpus import (
    document_key,
    stored_key,
    text_bytes,
    with_fields,
    join_results,
)
from tapmart.llm.hashing import ragged_indices, run_starts, span_hashes, winnow
from tapmart.llm.suffixes import longest_previous_factors
from tapmart.llm.workers import chunk_slices, make_text_udf, unpack_rows
from tapmart.operators.union import union_all
from tapmart.runtime import Materializer, materialize, scratch_tables

# Groups with more distinct snippets than this are split before suffix sorting. Sorting a group of this size takes
# about a second and 150 MB, which is cheaper than splitting it.
GROUP_SNIPPETS = IntSetting("spark.tapmart.groupSnippets", 2**14)

_MINIMIZER_BYTES = 4
_SNIPPETS_PER_BUCKET = 6_000
_SUFFIXES_PER_SORT = 4_000
_RANGE_SCHEMA = "place long, text_hash long, start long, end long"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_bytes binary"


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in an earlier document, or at a smaller offset in the same one. Matches may overlap but never
    cross documents, and are evaluated against the original input. Adds ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal runs, as half-open byte ranges) and ``kept_bytes``, which is binary because a span boundary may split
    a multi-byte character.

    Nothing is removed from null, empty or short texts. Duplicate rows count as one document and are not
    deduplicated against each other; null ids sort last. Long texts are never truncated. Empty input returns an
    empty DataFrame.
    """
    if min_bytes < _MINIMIZER_BYTES:
        raise ValueError(f"min_bytes must be at least {_MINIMIZER_BYTES}.")
    layout = _WindowLayout(min_bytes, anchor=max(2 * min_bytes // 5, _MINIMIZER_BYTES))
    with scratch_tables(docs.sparkSession, "substrings") as materializer:
        texts = materializer(distinct_texts(docs))
        schema = f"{_RANGE_SCHEMA}, lead int, snippet binary"
        candidates = materializer(
            map_with_occurrences(
                docs,
                texts,
                layout.fingerprints,
                2 / layout.leads,
                layout.suspects,
                schema,
            )
        )
        groups = union_all(
            _build_sort_groups(
                candidates.filter("snippet IS NOT NULL"), layout, materializer
            )
        )
        num_buckets = max(math.ceil(groups.count() / _SNIPPETS_PER_BUCKET), 1)
        first_occurrences = (
            groups.withColumn("bucket", pmod("core", lit(num_buckets)))
            .groupBy("bucket")
            .applyInArrow(
                lambda snippets: _first_occurrences(snippets, min_bytes), _RANGE_SCHEMA
            )
        )
        # First occurrences lie within the candidate ranges, so their combined sorted endpoints pair up into the
        # duplicate ranges.
        edges = materialize(
            candidates.filter("lead IS NULL")
            .select(*first_occurrences.columns)
            .union(first_occurrences)
            .groupBy("place", "text_hash")
            .agg(
                sort_array(flatten(collect_list(array("start", "end")))).alias("edges")
            )
            .select(stored_key().alias("key"), "edges")
        )
    joined, result_col = join_results(docs, document_key(), edges)
    dedup_udf = make_text_udf(
        docs.sparkSession, partial(_deduplicate_texts, min_bytes), _RESULT_SCHEMA
    )
    return with_fields(joined, dedup_udf(text_bytes(), col(result_col)["edges"])).drop(
        result_col
    )


@dataclass(frozen=True)
class _WindowLayout:
    """Window and anchor lengths in bytes. A window's *lead* is the offset of its anchor within the window."""

    window: int
    anchor: int

    @property
    def leads(self) -> int:
        """The number of possible anchor offsets within a window."""
        return self.window - self.anchor + 1

    def fingerprints(self, texts: list[bytes]) -> np.ndarray:
        """Return the hash of every anchor."""
        return self._runs(texts)[1]

    def suspects(self, block: Block) -> list[tuple]:
        """Return the candidate ranges (windows with a repeated anchor) and each distinct snippet's first occurrence.

        Also emits an empty range per text, which distinguishes it from its exact duplicates downstream.
        """
        keys = list(
            zip(block.rows["place"].to_pylist(), block.rows["text_hash"].to_pylist())
        )
        chunks = [
            (chunk.start, *self._runs(block.texts[chunk])) for chunk in block.chunks()
        ]
        runs = np.concatenate(
            [runs + [chunk_start, 0, 0, 0] for chunk_start, runs, _ in chunks]
        )
        is_repeated = (
            block.occurrences(np.concatenate([hashes for _, _, hashes in chunks])) > 1
        )

        ranges = [[*key, 0, 0] for key in keys]
        earliest_by_snippet: dict[bytes, tuple] = {}
        previous_end = None
        for text_idx, start, end, lead in runs[is_repeated].tolist():
            if previous_end == (text_idx, start):
                ranges[-1][-1] = end
            else:
                ranges.append([*keys[text_idx], start, end])
            previous_end = text_idx, end
            snippet = block.texts[text_idx][start : end + self.window - 1]
            row = (*keys[text_idx], start, end, lead, snippet)
            if row < earliest_by_snippet.setdefault(snippet, row):
                earliest_by_snippet[snippet] = row
        return [
            *((*candidate, None, None) for candidate in ranges),
            *earliest_by_snippet.values(),
        ]

    def _runs(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return (text index, start, end, lead) for each run of windows sharing an anchor, and the anchor hashes."""
        bounds = np.cumsum([0, *map(len, texts)])
        data = b"".join([*texts, bytes(self.window + 8)])
        ngram_hashes = (
            np.ndarray(bounds[-1] + self.leads, "<u4", data, strides=(1,))
            * np.uint32(0x9E3779B1)
            >> 16
        )
        anchors = winnow(ngram_hashes, self.leads)

        start_limits = np.maximum(bounds[1:] - self.window + 1, bounds[:-1])
        is_boundary = np.append(True, anchors[1:] != anchors[:-1])
        is_boundary[bounds] = is_boundary[start_limits] = True
        run_bounds = np.flatnonzero(is_boundary)
        starts, ends = run_bounds[:-1], run_bounds[1:]
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        in_bounds = starts < start_limits[text_idx]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        text_idx = text_idx[in_bounds]

        anchors = anchors[starts].astype(np.int64)
        runs = np.column_stack(
            [
                text_idx,
                starts - bounds[text_idx],
                ends - bounds[text_idx],
                anchors - starts,
            ]
        )
        return runs, span_hashes(data, anchors, np.full(len(anchors), self.anchor))


def _build_sort_groups(
    snippets: DataFrame, layout: _WindowLayout, materializer: Materializer
) -> Iterator[DataFrame]:
    """Yield deduplicated snippets with a ``core`` hash key that co-locates equal windows in groups of bounded size.

    The initial key is the anchor. Frequent phrases cause skew, so snippets in oversized groups are split into
    pieces with fewer windows, which share a longer substring to key on. Splitting stops at single windows, where
    deduplication leaves only the earliest occurrence of each.
    """
    max_group_size = GROUP_SNIPPETS.of(snippets.sparkSession)
    span = layout.leads
    while True:
        deduplicated = materializer(
            snippets.groupBy(xxhash64("snippet"), "snippet", "lead")
            .agg(F.min(struct("place", "text_hash", "start")).alias("origin"))
            .selectExpr(
                "origin.*",
                "lead",
                "snippet",
                f"xxhash64(substr(snippet, lead % {span} + 1, {layout.window - span + 1}), lead div {span}) AS core",
            )
        )
        hot_keys = materializer(
            deduplicated.groupBy("core")
            .count()
            .filter(f"count > {max_group_size}")
            .select("core")
        )
        if span == 1 or hot_keys.isEmpty():
            yield deduplicated
            return
        yield deduplicated.join(hot_keys, "core", "left_anti").select(
            *deduplicated.columns
        )
        span = max(span // 7, 1)
        snippets = _split_snippets(
            deduplicated.join(hot_keys, "core", "left_semi"), layout.window, span
        )


def _split_snippets(snippets: DataFrame, window: int, span: int) -> DataFrame:
    """Split snippets so that the leads of each piece's windows lie between consecutive multiples of ``span``."""
    return (
        snippets.selectExpr("*", f"lead - length(snippet) + {window} AS last_lead")
        .selectExpr(
            "*",
            f"explode(sequence(last_lead - last_lead % {span}, lead, {span})) AS floor",
        )
        .selectExpr(
            "*",
            f"least(lead, floor + {span - 1}) AS high",
            "greatest(last_lead, floor) AS low",
        )
        .selectExpr(
            "place",
            "text_hash",
            "start + lead - high AS start",
            f"substr(snippet, lead - high + 1, {window} + high - low) AS snippet",
            "high AS lead",
        )
    )


def _first_occurrences(snippets: pa.Table, window: int) -> pa.Table:
    """Return the ranges of windows whose longest previous factor is shorter than the window."""
    snippets = snippets.sort_by("core")
    data, bounds = unpack_rows(snippets["snippet"], "u1")
    window_counts = np.diff(bounds) - window + 1
    snippet_idx, window_offsets = ragged_indices(window_counts)
    corpus_order = pc.sort_indices(
        snippets, [(name, "ascending") for name in ("place", "text_hash", "start")]
    )
    positions = (
        np.argsort(corpus_order.to_numpy())[snippet_idx] * window + window_offsets
    )

    # Windows within a snippet have different leads, so single-snippet groups can skip the sort.
    group_starts = run_starts(snippets["core"].to_numpy())
    group_sizes = np.diff(group_starts, append=len(snippets))
    candidate_idx = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes)[snippet_idx])
    suffix_counts = np.add.reduceat(window_counts, group_starts)[group_sizes > 1]
    group_offsets = np.append(0, np.cumsum(suffix_counts))
    is_first = np.ones(len(snippet_idx), bool)
    for chunk in chunk_slices(suffix_counts, _SUFFIXES_PER_SORT):
        window_idx = candidate_idx[
            group_offsets[chunk.start] : group_offsets[chunk.stop]
        ]
        starts = bounds[snippet_idx[window_idx]] + window_offsets[window_idx]
        is_first[window_idx] = (
            longest_previous_factors(data, starts, positions[window_idx], window)
            < window
        )

    runs = run_starts(2 * snippet_idx + is_first)
    lengths = np.diff(runs, append=len(snippet_idx))[is_first[runs]]
    runs = runs[is_first[runs]]
    doc_keys = snippets.select(["place", "text_hash"]).take(snippet_idx[runs])
    starts = snippets["start"].to_numpy()[snippet_idx[runs]] + window_offsets[runs]
    return doc_keys.append_column("start", pa.array(starts)).append_column(
        "end", pa.array(starts + lengths)
    )


def _deduplicate_texts(
    window: int, texts: list[bytes], edges: list[list[int] | None]
) -> zip:
    return zip(*map(partial(_deduplicate_text, window), texts, edges))


def _deduplicate_text(
    window: int, text: bytes, edges: list[int] | None
) -> tuple[int, int, list[tuple[int, int]], bytes]:
    """Remove the duplicate window ranges, given in ``edges`` as flattened (start, end) pairs.

    ``edges`` is ``None`` for an exact duplicate of an earlier text.
    """
    if edges is None:
        edges = [0, len(text) - window + 1]
    span_bounds: list[int] = []
    for start, end in zip(edges[::2], edges[1::2]):
        if start >= end:
            continue
        if span_bounds and start <= span_bounds[-1]:
            span_bounds[-1] = end + window - 1
        else:
            span_bounds += [start, end + window - 1]
    kept_bytes = b"".join(
        text[start:end]
        for start, end in zip([0, *span_bounds[1::2]], [*span_bounds[::2], len(text)])
    )
    return (
        len(text),
        len(text) - len(kept_bytes),
        list(zip(span_bounds[::2], span_bounds[1::2])),
        kept_bytes,
    )
