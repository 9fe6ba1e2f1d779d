"""Vectorised 64-bit hashes of many substrings of one byte string.

With the running sums of ``byte * BASE ** position``, the hash of any substring is one difference,
shifted back by its start.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0, base ** 1, ...`` modulo 2 ** 64."""
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all of its bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class SubstringHash:
    """Hashes substrings; keeps the powers from text to text."""

    def __init__(self):
        self._up, self._down = powers(BASE, 1), powers(1, 1)

    def __call__(self, raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(raw) >= len(self._up):
            self._up = powers(BASE, 2 * len(raw) + 1)
            self._down = powers(pow(BASE, -1, 1 << 64), 2 * len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * self._up[:len(raw)], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))
