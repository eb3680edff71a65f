"""Vectorised 64-bit hashing of words, word windows and byte strings over batches of texts."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

WHITESPACE = b" \t\n\x0b\x0c\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_POSITIONS = np.arange(2**16, dtype=np.uint32)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Byte translation tables for word splitting. Separators map to spaces, and the last two tables also lowercase A-Z.
WHITESPACE_TABLE = _build_translation_table(WHITESPACE)
WHITESPACE_LOWER_TABLE = WHITESPACE_TABLE.lower()
ALPHANUMERIC_LOWER_TABLE = _build_translation_table(
    bytes(set(range(128)) - set((string.ascii_letters + string.digits).encode()))
).lower()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and position within that list, for flattened lists of the given lengths."""
    list_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        list_indices,
        np.arange(len(list_indices)) - (np.cumsum(lengths) - lengths)[list_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each non-empty slice of ``data`` in eight-byte blocks. ``data`` must end with seven bytes of padding."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_spans = np.flatnonzero(lengths > 8)
    span_idx, block_idx = ragged_indices((lengths[long_spans] - 1) // 8)
    span_idx = long_spans[span_idx]
    offsets = 8 * block_idx + 8
    tail_blocks = (
        blocks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_idx,
        mix64(mix64(tail_blocks) + offsets.view(np.uint64) * _HASH_MULTIPLIER),
    )
    return hashes + lengths.astype(np.uint64) * _HASH_MULTIPLIER


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the combined hash of each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def winnow(values: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of ``width`` 16-bit values.

    Selection depends only on the window's contents, so identical windows select the same element wherever they occur.
    """
    if width > len(_POSITIONS) // 2:
        raise ValueError(f"A window can span {len(_POSITIONS) // 2} positions at most.")
    min_positions = np.empty(max(len(values) - width + 1, 0), np.uint32)
    for start in range(0, len(min_positions), len(_POSITIONS) - width + 1):
        keys = values[start : start + len(_POSITIONS)].astype(np.uint32)
        keys <<= 16
        keys |= _POSITIONS[: len(keys)]
        covered = 1
        while covered < width:
            step = min(covered, width - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered = covered + step
        keys &= 0xFFFF
        np.add(keys, start, out=min_positions[start : start + len(keys)])
    return min_positions


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text ``i`` covers word indices ``[bounds[i], bounds[i + 1])``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], translation_table: bytes) -> Words:
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        transitions = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = transitions[::2] + 1
        ends = transitions[1::2] + 1
        bounds = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        return cls(data, starts, ends, bounds, span_hashes(data, starts, ends - starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def ranges(self) -> list[tuple[int, int]]:
        """Return the end-exclusive range of word indices for each text."""
        bounds = self.bounds.tolist()
        return list(zip(bounds, bounds[1:]))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def between(self, start: int, end: int) -> list[bytes]:
        """Return the words at indices ``[start, end)``."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]].split()
            if end > start
            else []
        )
