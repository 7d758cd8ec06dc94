"""Sorted integers in close to the fewest bits, searched without unpacking."""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


class EliasFano:
    """A non-decreasing sequence of 64-bit integers.

    The low bits of all values are packed side by side. The high bits are
    written in unary: value ``i`` with high part ``h`` sets bit ``h + i``.
    """

    def __init__(self, arrays: dict[str, np.ndarray], prefix: str = ""):
        self.n, self.low_bits = arrays[f"{prefix}shape"].tolist()
        self.high, self.ones, low = (arrays[prefix + k] for k in ("high", "ones", "low"))
        self.zeros = np.arange(len(self.ones)) * 64 - self.ones
        # a view of 8 bytes at every byte, for values that start anywhere
        self.low = np.ndarray(max(len(low) - 7, 0), "<u8", low, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray, prefix: str = "") -> dict[str, np.ndarray]:
        """Arrays that hold ``values``, for ``write_arrays`` and the constructor."""
        values = values.astype(np.uint64)
        n, top = len(values), int(values[-1]) + 1 if len(values) else 1
        low_bits = min(max(0, (top // max(n, 1)).bit_length() - 1), 56)
        bits = np.empty((n, low_bits), np.uint8)
        for k in range(low_bits):
            bits[:, k] = (values >> np.uint64(k)) & ONE
        low = np.packbits(bits.ravel(), bitorder="little")
        at = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        unary = np.zeros(-(-(n + (top >> low_bits) + 2) // 64) * 64, np.uint8)
        unary[at] = 1
        high = np.packbits(unary, bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(high), dtype=np.int64) - np.bitwise_count(high)
        return {f"{prefix}shape": np.array([n, low_bits]), f"{prefix}high": high, f"{prefix}ones": ones,
                f"{prefix}low": np.concatenate((low, np.zeros(8, np.uint8)))}

    @staticmethod
    def _select(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Position of the set bit with ``rank`` set bits below it, in each word."""
        words, rank, at = words.copy(), rank.copy(), np.zeros(len(rank), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(words & np.uint64((1 << step) - 1)).astype(np.int64)
            skip = rank >= below
            rank -= below * skip
            at += step * skip
            words >>= (step * skip).astype(np.uint64)
        return at

    def _low(self, i: np.ndarray) -> np.ndarray:
        bit = i * self.low_bits
        return (self.low[bit >> 3] >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        """Values at positions ``i``."""
        word = np.searchsorted(self.ones, i, "right") - 1
        at = word * 64 + self._select(self.high[word], i - self.ones[word])
        return ((at - i).astype(np.uint64) << np.uint64(self.low_bits)) | self._low(i)

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part."""
        zero = np.maximum(high - 1, 0)
        word = np.searchsorted(self.zeros, zero, "right") - 1
        at = word * 64 + self._select(~self.high[word], zero - self.zeros[word])
        return np.where(high > 0, at - zero, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of the first value that is not smaller than each of ``values``."""
        values = values.astype(np.uint64)
        if not self.n or not len(values):
            return np.zeros(len(values), np.int64)
        most = int(self[np.array([self.n - 1])][0])
        beyond = values > most
        values = np.where(beyond, np.uint64(0), values)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        low = values & np.uint64((1 << self.low_bits) - 1)
        start, end = self._below(high), self._below(high + 1)
        while (open_ := np.flatnonzero(start < end)).size:
            middle = (start[open_] + end[open_]) // 2
            smaller = self._low(middle) < low[open_]
            start[open_[smaller]] = middle[smaller] + 1
            end[open_[~smaller]] = middle[~smaller]
        return np.where(beyond, self.n, start)
