"""Byte-pair merging with a segment tree over the byte positions of a piece.

Each leaf stores the rank of the pair starting at its position, with the position packed into the low bits. Each
internal node stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank.
Active positions form a doubly linked list, and a merge updates three leaves and their ancestors, giving O(n log n)
time for n bytes.

Position 0 and positions past the end of the piece are sentinels, so neither boundary needs special handling.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

import numpy as np
import pandas as pd

_NO_RANK = 2**24 - 1
_MAX_VECTORISED_DEPTH = 7
_VECTORISED_TREE_COUNT = 2048
# A pair's key is left_id * multiplier + right_id. An odd multiplier spreads the keys across hash buckets.
_LEFT_HASH_MULTIPLIER = 0x9E3779B1


class PairMerger:
    """Encodes byte sequences as token ids, packed as little-endian 32-bit integers. A token's id is its rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if (
            any(bytes([value]) not in ranks for value in range(256))
            or max(ranks.values()) >= _NO_RANK
        ):
            raise ValueError(
                f"A byte-level vocabulary needs all 256 single bytes, and ranks below {_NO_RANK}."
            )
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        self._pairs = {
            ranks[token[:split]] * _LEFT_HASH_MULTIPLIER + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pair_index = pd.Index(list(self._pairs), dtype=np.int64)
        self._pair_ranks = np.array([*self._pairs.values(), _NO_RANK], np.int32)

    def encode(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """Map each piece to its packed token ids. A piece already in the vocabulary is encoded as a single token."""
        encoded, pieces_by_depth = {}, defaultdict(list)
        for piece in pieces:
            if piece in self._ranks:
                encoded[piece] = self._ranks[piece].to_bytes(4, "little")
            else:
                pieces_by_depth[len(piece).bit_length()].append(piece)
        for depth, group in pieces_by_depth.items():
            for start in range(0, len(group), _VECTORISED_TREE_COUNT):
                batch = group[start : start + _VECTORISED_TREE_COUNT]
                # One vectorised step costs as much as dozens of scalar merges, however small the batch is.
                vectorise = depth <= _MAX_VECTORISED_DEPTH and len(batch) >= 32
                encoded.update(
                    zip(
                        batch,
                        (
                            self.merge_together(batch, depth)
                            if vectorise
                            else map(self.merge, batch)
                        ),
                    )
                )
        return encoded

    def merge(self, piece: bytes) -> bytes:
        """Apply byte-pair merges to a single piece of any length."""
        depth = len(piece).bit_length()
        width = 1 << depth
        tokens = [_NO_RANK, *self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()]
        tokens += [_NO_RANK] * (width - len(piece))
        next_pos = list(range(1, width + 2))
        prev_pos = list(range(-1, width))

        def compute_leaf(position: int) -> int:
            pair_key = (
                tokens[position] * _LEFT_HASH_MULTIPLIER + tokens[next_pos[position]]
            )
            return self._pairs.get(pair_key, _NO_RANK) << depth | position

        tree = [0] * width + [compute_leaf(position) for position in range(width)]
        for node in reversed(range(1, width)):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] >> depth != _NO_RANK:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            tokens[left], tokens[right] = rank, _NO_RANK
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for position in (right, left, prev_pos[left]):
                node = width + position
                min_value = compute_leaf(position)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return np.array(
            [token for token in tokens if token != _NO_RANK], "<u4"
        ).tobytes()

    def merge_together(self, pieces: list[bytes], depth: int) -> list[bytes]:
        """Run a vectorised :meth:`merge` on pieces shorter than ``2 ** depth``, with one merge per tree per step."""
        width, n_pieces = 1 << depth, len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n_pieces)
        positions = np.arange(2 * width)
        tokens = np.full((n_pieces, 2 * width), _NO_RANK)
        byte_ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        tokens[(positions > 0) & (positions <= lengths[:, None])] = byte_ids

        tree = np.zeros((n_pieces, 2 * width), np.int32)
        tree[:, width:] = (
            self._rank_of(tokens[:, :width], tokens[:, 1 : width + 1]) << depth
            | positions[:width]
        )
        for level in (width >> height for height in range(1, depth + 1)):
            children = tree[:, 2 * level : 4 * level]
            tree[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])

        # From here on, all arrays are flattened and each piece is addressed by its row offset.
        tokens, tree = tokens.ravel(), tree.ravel()
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = np.arange(-1, len(tokens) - 1)
        offsets = np.arange(n_pieces) * 2 * width
        while len(offsets := offsets[tree[offsets + 1] >> depth != _NO_RANK]):
            roots = tree[offsets + 1]
            left = offsets + roots % width
            right = next_pos[left]
            tokens[left], tokens[right] = roots >> depth, _NO_RANK
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left

            changed = np.stack([right, left, prev_pos[left]])
            nodes = changed - offsets + width
            tree[offsets + nodes] = self._rank_of(
                tokens[changed], tokens[next_pos[changed]]
            ) << depth | (changed - offsets)
            for _ in range(depth):
                children, nodes = offsets + nodes, nodes >> 1
                tree[offsets + nodes] = np.minimum(tree[children], tree[children ^ 1])

        is_active = tokens != _NO_RANK
        packed = tokens[is_active].astype("<u4").tobytes()
        ends = (4 * np.cumsum(is_active.reshape(n_pieces, -1).sum(axis=1))).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[
            self._pair_index.get_indexer((left * _LEFT_HASH_MULTIPLIER + right).ravel())
        ].reshape(left.shape)
