"""Longest-previous-factor (LPF) arrays.

Based on Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time". For a given suffix, the earlier
suffix with the longest common prefix (LCP) is the nearest suffix array entry with a smaller position, either before
or after it.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return, for each suffix of ``data`` in ``starts``, its maximum LCP length with any earlier suffix.

    ``positions`` are distinct numbers that define which suffix is earlier. Only the first ``depth`` bytes are
    compared, and every suffix must be at least that long.
    """
    suffix_array, lcp = _suffix_array(data, starts, depth)
    suffix_positions = positions[suffix_array]
    previous_lcp = _lcp_with_previous_smaller(suffix_positions, lcp)
    next_lcp = _lcp_with_previous_smaller(suffix_positions[::-1], lcp[::-1])[::-1]
    lpf = np.empty(len(starts), np.int64)
    lpf[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return lpf


def _suffix_array(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP length of each pair of adjacent entries."""
    prefixes = sliding_window_view(data, depth)
    order = np.argsort(prefixes[starts].view(f"S{depth}").ravel(), kind="stable")
    sorted_prefixes = prefixes[starts[order]]
    mismatches = np.ones((max(len(order) - 1, 0), depth + 1), bool)
    np.not_equal(sorted_prefixes[1:], sorted_prefixes[:-1], out=mismatches[:, :depth])
    return order, mismatches.argmax(axis=1)


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the minimum of ``lcp`` between each entry and the nearest preceding entry with a smaller position.

    Uses vectorised pointer jumping: an entry that points to a larger position copies that entry's pointer.
    An entry stops early once its LCP reaches zero.
    """
    pointers = np.arange(len(positions)) - 1
    min_lcp = np.append(0, lcp)[: len(positions)]
    active = np.arange(len(positions))
    while len(
        active := active[
            (min_lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
    ):
        skipped = pointers[active]
        min_lcp[active], pointers[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            pointers[skipped],
        )
    return min_lcp
