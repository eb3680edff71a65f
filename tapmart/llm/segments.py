"""Partition-based signatures for an exact Jaccard similarity join.

Implements Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Sets are grouped into bands by size, and each band hash-partitions all tokens into a fixed number of segments.
Two similar sets differ in at most ``h`` tokens. If each segment is allocated 0, 1 or 2 *units*, ``h + 1`` in total,
then by the pigeonhole principle some segment differs in fewer tokens than it has units. The two sets therefore
match exactly on a one-unit segment, or match up to one deleted token on a two-unit segment.

A set is *indexed* in its own band, under its segments and their one-deletion neighbourhoods. It *probes* every
band that could contain a match no larger than itself, allocating units to minimise the number of candidates.

A passage shared by many sets produces *hot* signatures, whose posting lists would pair all those sets with one
another. Only sets that consist almost entirely of frequent tokens are indexed under them. Any other set must share
one of its rarest tokens with each larger match, so it is indexed under those tokens instead (prefix filtering),
and a set that probes a hot signature also probes its own rarest tokens. Neither case misses a similar pair.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tapmart.llm.hashing import mix64, run_starts

# A segment can be empty in any set, so probing an empty segment costs more than probing any token.
_UNSELECTIVE_COST = 2**20
_DELETION_SALT = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class _Partition:
    """A token set partitioned into the segments of one band."""

    segment_of: np.ndarray
    signatures: np.ndarray
    # Per token: its segment's signature with the token deleted, and the frequency of the rarest remaining token.
    deletions: np.ndarray
    deletion_costs: np.ndarray
    # Per segment: the frequencies of its two rarest tokens. Frequencies count other sets only.
    costs: np.ndarray

    @classmethod
    def of(
        cls, tokens: np.ndarray, frequencies: np.ndarray, band: int, num_segments: int
    ) -> _Partition:
        segment_of = ((tokens >> 32) * np.uint64(num_segments) >> 32).view(np.int64)
        signatures = mix64(
            np.arange(num_segments, dtype=np.uint64) + np.uint64(band << 48)
        )
        np.add.at(signatures, segment_of, tokens)

        sorted_keys = np.sort(segment_of * _UNSELECTIVE_COST + frequencies)
        segment_ids, sorted_freqs = np.divmod(sorted_keys, _UNSELECTIVE_COST)
        first_idx = run_starts(segment_ids)
        second_idx = first_idx[np.diff(first_idx, append=len(tokens)) > 1] + 1
        costs = np.full((2, num_segments), _UNSELECTIVE_COST)
        costs[0, segment_ids[first_idx]], costs[1, segment_ids[second_idx]] = (
            sorted_freqs[first_idx],
            sorted_freqs[second_idx],
        )

        min_cost, second_cost = costs[:, segment_of]
        deletion_costs = np.where(frequencies == min_cost, second_cost, min_cost)
        return cls(
            segment_of,
            signatures,
            signatures[segment_of] - tokens,
            deletion_costs,
            costs,
        )


@dataclass(frozen=True)
class SegmentScheme:
    """Signature scheme for finding all pairs of sets with a Jaccard similarity of at least ``threshold``.

    In every such pair, the larger set probes at least one signature that the other is indexed under.

    A set is passed as its distinct token hashes and their ``frequencies``: the approximate number of other sets
    that contain each token. A token's frequency must be the same in every set, and zero only if no other set
    contains it. Signatures that include such a token cannot match and are omitted. A signature is hot if the
    frequency of each of its tokens exceeds ``crowd``.
    """

    threshold: Fraction
    crowd: int = 64

    def smallest_partner(self, size: int) -> int:
        """Return the minimum token overlap between a set of this size and any similar set."""
        return math.ceil(self.threshold * size)

    def largest_partner(self, size: int, num_shared: int) -> int:
        """Return the maximum size of a similar set, given that only ``num_shared`` tokens occur in other sets."""
        return math.floor(num_shared * (1 + self.threshold) / self.threshold) - size

    def indexed(self, tokens: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the index signatures of a set."""
        partition = self._partition(tokens, frequencies, len(tokens).bit_length())
        signatures = np.concatenate(
            [partition.signatures, partition.deletions ^ _DELETION_SALT]
        )
        costs = np.concatenate([partition.costs[0], partition.deletion_costs])
        can_match = costs > 0
        is_hot = self._is_crowded(costs)
        if is_hot.any():
            prefix = _select_prefix_tokens(
                tokens,
                frequencies,
                math.ceil(2 * self.threshold / (1 + self.threshold) * len(tokens)),
            )
            if frequencies[prefix[-1]] <= self.crowd:
                prefix_tokens = tokens[prefix[frequencies[prefix] > 0]]
                return np.concatenate(
                    [signatures[can_match & ~is_hot], prefix_tokens]
                ).view(np.int64)
        return signatures[can_match].view(np.int64)

    def probed(self, tokens: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Return the probe signatures of a set."""
        size, probes = len(tokens), []
        for band in range(
            self.smallest_partner(size).bit_length(), size.bit_length() + 1
        ):
            partition = self._partition(tokens, frequencies, band)
            max_distance = (
                (size + min(size, 2**band - 1))
                * (1 - self.threshold)
                // (1 + self.threshold)
            )
            units = _allocate_units(partition.costs, max_distance + 1)
            deletion_mask = units[partition.segment_of] == 2
            probes += [
                (partition.signatures[units >= 1], partition.costs[0, units >= 1]),
                (
                    partition.signatures[units == 2] ^ _DELETION_SALT,
                    partition.costs[0, units == 2],
                ),
                (
                    partition.deletions[deletion_mask],
                    partition.deletion_costs[deletion_mask],
                ),
            ]
        signatures, costs = map(np.concatenate, zip(*probes))
        if not self._is_crowded(costs).any():
            return signatures[costs > 0].view(np.int64)
        prefix = _select_prefix_tokens(tokens, frequencies, self.smallest_partner(size))
        prefix_tokens = tokens[
            prefix[(frequencies[prefix] > 0) & (frequencies[prefix] <= self.crowd)]
        ]
        return np.concatenate([signatures[costs > 0], prefix_tokens]).view(np.int64)

    def _is_crowded(self, costs: np.ndarray) -> np.ndarray:
        return (costs > self.crowd) & (costs != _UNSELECTIVE_COST)

    def _partition(
        self, tokens: np.ndarray, frequencies: np.ndarray, band: int
    ) -> _Partition:
        """Partition a set for a band. Band ``b`` contains the sets whose size has a bit length of ``b``.

        The segment count is one more than the maximum number of tokens in which those sets can differ from a match.
        """
        num_segments = (2**band - 1) * (1 - self.threshold) // self.threshold + 1
        return _Partition.of(tokens, frequencies, band, num_segments)


def _allocate_units(costs: np.ndarray, num_units: int) -> np.ndarray:
    """Allocate units to segments at minimum cost. Greedy is optimal: a second unit never costs less than the first."""
    cheapest = np.argsort(costs.ravel(), kind="stable")[:num_units]
    return np.bincount(cheapest % costs.shape[1], minlength=costs.shape[1])


def _select_prefix_tokens(
    tokens: np.ndarray, frequencies: np.ndarray, min_overlap: int
) -> np.ndarray:
    """Return the indices, rarest first, of the shortest prefix that includes one of any ``min_overlap`` tokens."""
    return np.lexsort((tokens, frequencies))[: len(tokens) - min_overlap + 1]
