"""A keyed permutation over an integer range of arbitrary size."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

_FEISTEL_ROUNDS = 10


class KeyedCycle:
    """A keyed cyclic permutation over any integer range.

    The cycle order comes from a ten-round balanced Feistel network keyed with SHAKE-256, using cycle walking to stay in
    range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). Each value maps to its successor in that
    order, so there are no fixed points, and ``step=-1`` inverts ``step=1``.
    """

    def __init__(self, key: bytes, step: int) -> None:
        self._key = hashlib.sha256(key).digest()
        self._step = step

    def move(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``[0, size)``. Each ``tweak`` selects an independent permutation."""
        position = self._walk(value, size, tweak, range(_FEISTEL_ROUNDS))
        return self._walk(
            (position + self._step) % size, size, tweak, range(_FEISTEL_ROUNDS)[::-1]
        )

    def move_choices(
        self, values: Sequence, choices: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``values`` jointly as one mixed-radix number, keeping each within its own ``choices``."""
        number = 0
        for value, allowed in zip(values, choices, strict=True):
            number = number * len(allowed) + allowed.index(value)
        number = self.move(number, math.prod(map(len, choices)), tweak)
        permuted = []
        for allowed in reversed(choices):
            number, index = divmod(number, len(allowed))
            permuted.append(allowed[index])
        return permuted[::-1]

    def _walk(self, value: int, size: int, tweak: str, rounds: range) -> int:
        half_bits = (size.bit_length() + 1) // 2
        half_bytes = (half_bits + 7) // 8
        mask = (1 << half_bits) - 1
        prefix = self._key + f"{tweak}:{size:x}:".encode()
        while True:
            left, right = value >> half_bits, value & mask
            for round_idx in rounds:
                digest = hashlib.shake_256(
                    prefix + bytes([round_idx]) + right.to_bytes(half_bytes)
                ).digest(half_bytes)
                left, right = right, left ^ (int.from_bytes(digest) & mask)
            value = right << half_bits | left
            if value < size:
                return value
