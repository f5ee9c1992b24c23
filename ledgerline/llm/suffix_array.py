"""Suffix arrays and common prefixes of byte texts in numpy.

Texts count as if zero bytes followed them.
"""

from __future__ import annotations

import numpy as np


def words_at(data: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each place of ``data`` as one number (a view; zeros follow the end)."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), kind, padded, strides=(1,))


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order, by Larsson-Sadakane refinement.

    Suffixes are sorted by their first eight bytes.  Each further step doubles that number: a group of
    suffixes still equal is sorted by the ranks of what follows the equal part.  Suffixes that stand
    alone are not touched again, so steps get cheap where little is repeated.
    """
    key = words_at(data, ">u8").astype(np.uint64)
    order = np.argsort(key)
    key = key[order]
    at, equal, rank = np.arange(len(data)), 8, np.empty(len(data) + 1, np.int64)
    rank[-1] = -1  # what follows the end comes first
    while True:
        first = np.ones(len(at), bool)
        first[1:] = key[1:] != key[:-1]
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(at)))
        rank[order[at]] = np.repeat(at[starts], sizes)
        at = at[np.repeat(sizes > 1, sizes)]
        if not len(at) or equal >= len(data):
            return order
        group = order[at]
        key = (rank[group] << 32) + rank[np.minimum(group + equal, len(data))] + 1
        by_key = np.argsort(key)
        order[at], key = group[by_key], key[by_key]
        equal *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, longest: int, lane: int = 256) -> np.ndarray:
    """Bytes that each suffix of ``order`` shares with the one before it, up to ``longest``.

    Kasai's rule: the next suffix of the text shares at most one byte less with its predecessor, so
    comparison goes on where it stopped.  The text is cut into lanes that advance side by side.
    """
    before = np.full(len(data), -1)
    before[order[1:]] = order[:-1]
    words, out = words_at(np.concatenate([data, np.zeros(longest + 8, np.uint8)])), np.zeros(len(data), np.int64)
    starts = np.arange(0, len(data), lane)
    shared = np.zeros(len(starts), np.int64)
    for step in range(min(lane, len(data))):
        i = starts + step
        if i[-1] >= len(data):
            starts, shared, i = starts[:-1], shared[:-1], i[:-1]
        shared = np.maximum(shared - 1, 0)
        shared[before[i] < 0] = 0
        live = np.flatnonzero((before[i] >= 0) & (shared < longest))
        while len(live):
            differ = words[i[live] + shared[live]] ^ words[before[i[live]] + shared[live]]
            # the lowest bit set tells the first byte that differs; zero: all eight are equal
            low = (differ & (~differ + np.uint64(1))).astype(np.float64)
            same = np.where(differ == 0, 8, (np.log2(np.maximum(low, 1)) // 8).astype(np.int64))
            shared[live] += same
            live = live[(same == 8) & (shared[live] < longest)]
        shared = np.minimum(shared, longest)
        out[i] = shared
    return out[order]
