"""Rolling hashes of byte strings, for whole Arrow batches at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15


class Rolling:
    """64-bit polynomial hashes: equal strings hash alike wherever they stand.

    ``fold`` gives upper and lower case ASCII letters the same value.
    """

    def __init__(self, size: int, fold: bool = False):
        self.value = np.random.default_rng(20).integers(0, 1 << 64, 256, dtype=np.uint64)
        if fold:
            self.value[65:91] = self.value[97:123]
        self.up, self.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)

    def prefix(self, data: np.ndarray) -> np.ndarray:
        """Sums from which ``hash`` takes the hash of any stretch of ``data``."""
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.value[data] * self.down[:len(data)], out=out[1:])
        return out

    def hash(self, prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((prefix[end] - prefix[start]) * self.up[start])


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each bit over the whole number; a bijection."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a column one after another, and where each text starts and the last one ends."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
