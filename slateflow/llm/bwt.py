"""Merge Burrows-Wheeler transforms of string collections.

All strings have the same length and end with ``STOP``, the smallest symbol. In
a transform, the suffixes that are only ``STOP`` come first, in the order of
their strings.
"""

from __future__ import annotations

import numpy as np

STOP = 0


def transform(strings: np.ndarray) -> np.ndarray:
    """The transform of ``strings``, one per row, without their ``STOP``."""
    n, width = strings.shape
    rows = np.zeros((n, width + 1), np.int64)
    rows[:, :-1] = strings
    # ranks of prefixes of length 1, 2, 4, ... of all suffixes
    rank, length = rows, 1
    while length <= width:
        later = np.zeros_like(rank)
        later[:, :-length] = rank[:, length:]
        _, rank = np.unique(rank * (int(rank.max(initial=0)) + 1) + later, return_inverse=True)
        rank, length = rank.reshape(rows.shape), 2 * length
    # equal suffixes keep the order of their strings
    order = np.argsort(rank.ravel(), kind="stable")
    return np.roll(rows, 1, axis=1).ravel()[order].astype(np.uint8)


def merge_transforms(parts: list[np.ndarray], counts: list[int], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the suffixes of all parts by their first ``depth`` symbols.

    Returns the class of every suffix, part after part, where suffixes with the
    same first ``depth`` symbols share a class; and the order of suffixes.

    ``source`` names the part that each merged place takes its next suffix from.
    One refinement (Holt and McMillan, 2014) deals the places out by the symbol
    before their suffix, which sorts them by one symbol more. A class splits
    where neighbours came from different classes, which is where the common
    prefix ends. No suffix is ever compared or sorted as a string.
    """
    symbols = np.concatenate(parts)
    source = np.repeat(np.arange(len(parts), dtype=np.uint16), [len(p) for p in parts])
    stops = np.repeat(np.arange(len(parts), dtype=np.uint16), counts)
    group = np.zeros(len(source), np.int32)
    merged = np.empty_like(symbols)
    for _ in range(depth):
        merged[np.argsort(source, kind="stable")] = symbols
        dealt = np.argsort(merged, kind="stable")[len(stops):]
        symbol, came_from = merged[dealt], group[dealt]
        source = np.concatenate((stops, source[dealt]))
        new = np.zeros(len(source), bool)
        new[len(stops):] = True
        new[len(stops) + 1:] = (symbol[1:] != symbol[:-1]) | (came_from[1:] != came_from[:-1])
        group = np.cumsum(new, dtype=np.int32)
    place = np.argsort(source, kind="stable")
    return group[place], place


def suffix_places(part: np.ndarray, n: int, width: int) -> np.ndarray:
    """Place in the transform ``part`` of each suffix of its ``n`` strings of ``width`` symbols."""
    before = np.empty(len(part), np.int64)
    before[np.argsort(part, kind="stable")] = np.arange(len(part))
    places = np.empty((n, width + 1), np.int64)
    places[:, width] = np.arange(n)
    for k in range(width - 1, -1, -1):
        places[:, k] = before[places[:, k + 1]]
    return places
