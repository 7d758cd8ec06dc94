"""Arrays that travel between blocks of documents and shards of hashes."""

from __future__ import annotations

from functools import cache

import numpy as np
import pandas as pd
import zstandard


def ranges_of(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each hash: equal ranges, so that sorted hashes stay in order."""
    return ((hashes >> np.uint64(32)) * np.uint64(n_shards) >> np.uint64(32)).astype(np.int64)


def joined(blobs: pd.Series, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All arrays in one, and where each begins and ends."""
    return (np.frombuffer(b"".join(blobs), kind),
            np.concatenate(([0], np.cumsum([len(b) // np.dtype(kind).itemsize for b in blobs]))))


@cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


def packed(values: np.ndarray) -> bytes:
    """The array with equal bytes of all values side by side, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T
    return _compressor().compress(planes.tobytes())


def unpacked(blobs: pd.Series, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Like ``joined``, for arrays that were packed."""
    decompress, size = zstandard.ZstdDecompressor().decompress, np.dtype(kind).itemsize
    parts = [np.frombuffer(decompress(b), np.uint8).reshape(size, -1).T.tobytes() for b in blobs]
    return joined(pd.Series(parts, dtype=object), kind)
