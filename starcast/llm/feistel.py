"""Keyed permutations of integer ranges of any size (Black and Rogaway, 2002)."""

import hashlib
import hmac
import math
from dataclasses import dataclass, field

_N_ROUNDS = 10


@dataclass(frozen=True)
class Feistel:
    """A family of permutations, one for each size and tweak, or their inverses if ``backwards``."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def permute(self, number: int, size: int, tweak: str) -> int:
        """Permute a number in ``range(size)``. There are no fixed points if ``size`` is above 1.

        The Feistel network defines a cyclic order, and each number maps to the next in that order.
        """
        position = self._walk(number, size, tweak, undo=False)
        return self._walk(
            (position + (-1 if self.backwards else 1)) % size, size, tweak, undo=True
        )

    def _walk(self, number: int, size: int, tweak: str, undo: bool) -> int:
        """Cycle-walk the network on the smallest square domain >= ``size`` until back in range."""
        modulus = math.isqrt(size - 1) + 1
        subkey = hmac.digest(self.key, f"{tweak}/{size:x}".encode(), "sha256")

        def round_function(round_index: int, half: int) -> int:
            stream = hashlib.shake_256(subkey + f"{round_index}/{half:x}".encode())
            return int.from_bytes(stream.digest(modulus.bit_length() // 8 + 16), "big")

        while True:
            left, right = divmod(number, modulus)
            for round_index in reversed(range(_N_ROUNDS)) if undo else range(_N_ROUNDS):
                if undo:
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            number = left * modulus + right
            if number < size:
                return number
