"""Brute-force reference implementations of the corpus operators, over (doc_id, text, source) rows."""

from __future__ import annotations

import hashlib
import itertools
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from pathlib import Path

import tiktoken

from tapmart.llm.byte_bpe import SPLIT_PATTERN, parse_ranks
from tapmart.llm.queries import BYTE_RANKS
from tapmart.llm.tokenizer_files import resolve_tokenizer_path


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def sliding_windows(items, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def find_contiguous_spans(positions) -> list[tuple[int, int]]:
    spans = []
    for position in sorted(positions):
        spans.append(
            (
                spans.pop()[0] if spans and spans[-1][1] == position else position,
                position + 1,
            )
        )
    return spans


def sort_distinct_documents(docs) -> list[tuple]:
    """Return the distinct (doc_id, text) pairs, sorted by ID with nulls last."""
    return sorted(
        dict.fromkeys(doc[:2] for doc in docs),
        key=lambda doc: (doc[0] is None, doc[0] or 0),
    )


def line_dedup(docs, width: int = 3) -> list[tuple]:
    """Remove duplicate windows of lines, keeping the first occurrence.

    Return (doc_id, remaining text, line count, removed line count, removed spans) for each document.
    """
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(docs):
        lines, removed = text.split("\n") if text else [], set()
        non_blank_lines = [
            (index, line.strip(" \t\r\x0b\x0c"))
            for index, line in enumerate(lines)
            if split_words(line)
        ]
        for window in sliding_windows(non_blank_lines, width):
            line_indices, content = zip(*window)
            if content in seen:
                removed.update(range(line_indices[0], line_indices[-1] + 1))
            seen.add(content)
        deduped_text = (
            "\n".join(line for index, line in enumerate(lines) if index not in removed)
            if text
            else text
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            len(removed),
            find_contiguous_spans(removed),
        )
    return [results[doc[:2]] for doc in docs]


def substring_dedup(docs, min_length: int = 100) -> list[tuple]:
    """Remove duplicate substrings of at least ``min_length`` bytes, keeping the first occurrence.

    Return (doc_id, byte count, removed byte count, removed spans, remaining bytes) for each document.
    """
    seen, results = set(), {}
    for doc_id, text in sort_distinct_documents(docs):
        data, removed, last_span_end = (text or "").encode(), set(), 0
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed.update(range(max(start, last_span_end), start + min_length))
                last_span_end = start + min_length
            seen.add(data[start : start + min_length])
        deduped_bytes = (
            bytes(
                value for position, value in enumerate(data) if position not in removed
            )
            if removed
            else data
        )
        results[doc_id, text] = (
            doc_id,
            len(data),
            len(removed),
            find_contiguous_spans(removed),
            deduped_bytes,
        )
    return [results[doc[:2]] for doc in docs]


def build_shingles(text: str | None, width: int) -> set[tuple]:
    words = split_words(lowercase_ascii(text))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def find_similar_pairs(texts, threshold: Fraction, width: int) -> list[tuple]:
    """Return (index a, index b, intersection size, union size) for text pairs that meet the Jaccard threshold."""
    shingle_sets = [build_shingles(text, width) for text in texts]
    inverted_index = defaultdict(list)
    overlap_counts = Counter()
    for text_index, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(text_index)
    for postings in inverted_index.values():
        overlap_counts.update(itertools.combinations(postings, 2))
    candidates = (
        (a, b, overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
        for (a, b), overlap in overlap_counts.items()
    )
    return [pair for pair in candidates if pair[2] >= threshold * pair[3]]


def find_component_representatives(
    docs, threshold: Fraction = Fraction(3, 4), width: int = 5
) -> dict[tuple, tuple]:
    """Map each (doc_id, text) pair to the first pair, in ID order, of its connected component."""
    sorted_docs = sort_distinct_documents(docs)
    labels = list(range(len(sorted_docs)))
    for a, b, *_ in find_similar_pairs(
        [text for _, text in sorted_docs], threshold, width
    ):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return {doc: sorted_docs[label] for doc, label in zip(sorted_docs, labels)}


def jaccard_classes(
    docs, threshold: Fraction = Fraction(3, 4), width: int = 5
) -> list[tuple]:
    representatives = find_component_representatives(docs, threshold, width)
    return [
        (doc[0], len(build_shingles(doc[1], width)), representatives[doc[:2]][0])
        for doc in docs
    ]


def quality(docs) -> list[tuple]:
    """Apply the quality rules and remove boilerplate lines.

    Each result holds the doc_id, the five metrics, the ``base_failed`` and ``kept`` flags, and the cleaned text.
    """

    def normalize_line(line: str) -> str:
        return re.sub("[0-9]", "0", "".join(split_words(lowercase_ascii(line))))

    docs_per_source = Counter(source for _, _, source in set(docs))
    doc_frequencies = Counter(
        (source, line)
        for _, text, source in set(docs)
        for line in set(map(normalize_line, split_lines(text)))
    )
    boilerplate = {
        key
        for key, count in doc_frequencies.items()
        if key[1] and count > 5 and 100 * count > docs_per_source[key[0]]
    }
    results = []
    for doc_id, text, source in docs:
        words = split_words(text)
        non_blank_lines = [line for line in split_lines(text) if split_words(line)]
        ngram_counts = Counter(ngrams := sliding_windows(words, 5))
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
        cleaned_text = (
            "\n".join(
                line
                for line in split_lines(text)
                if (source, normalize_line(line)) not in boilerplate
            )
            if text
            else text
        )
        base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
        is_kept = not base_failed and len(split_words(cleaned_text)) >= max(
            10, len(words) / 4
        )
        symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            sum(map(len, words)),
            symbol_count,
            len(non_blank_lines) - len(set(non_blank_lines)),
            len(repeated_positions),
        )
        results.append((doc_id, *metrics, base_failed, is_kept, cleaned_text))
    return results


def split_lines(text: str | None) -> list[str]:
    return (text or "").split("\n")


def benchmark_overlap(docs, items, width: int = 10) -> list[tuple]:
    """Find n-gram overlap between documents and benchmark items.

    Return (doc_id, word count, matched word count, matched spans, matched item IDs) for each document.
    """

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in sliding_windows(
            tokenize(text), min(width, len(tokenize(text))) or 1
        ):
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    ngram_lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text, _ in docs:
        matched_positions, matched_item_ids = set(), set()
        for length in ngram_lengths:
            for start, ngram in enumerate(sliding_windows(tokenize(text), length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (
                doc_id,
                len(tokenize(text)),
                len(matched_positions),
                find_contiguous_spans(matched_positions),
                sorted(matched_item_ids),
            )
        )
    return results


@cache
def library_encoding(name: str = BYTE_RANKS) -> tiktoken.Encoding:
    ranks = parse_ranks(Path(resolve_tokenizer_path(name)).read_bytes())
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
