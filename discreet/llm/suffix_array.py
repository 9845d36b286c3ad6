"""Suffix arrays by Larsson-Sadakane refinement, with Kasai common prefixes.

Suffixes are sorted by their first symbols, then by twice as many, and so on;
only groups that are still equal are sorted again.
"""

from __future__ import annotations

import numpy as np


def first_ranks(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Sort keys of all suffixes and how many symbols they cover: 8 for bytes, else 1."""
    if symbols.dtype != np.uint8:
        return symbols.astype(np.uint64), 1
    padded = np.concatenate([symbols, np.zeros(8, np.uint8)])
    key = np.zeros(len(symbols), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + len(symbols)]
    return key, 8


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Positions of ``symbols`` in the order of their suffixes.

    The end of the sequence sorts before every symbol.
    """
    n = len(symbols)
    key, depth = first_ranks(symbols)
    order = np.argsort(key)
    rank = np.zeros(n + 1, np.int64)  # 1 + the place of the group's first suffix; 0 past the end
    new = np.r_[True, key[order][1:] != key[order][:-1]] if n else np.zeros(0, bool)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    open_ = np.flatnonzero(~(new & np.r_[new[1:], True])) if n else np.zeros(0, np.int64)
    while len(open_):
        at = order[open_]
        group, following = rank[at], rank[np.minimum(at + depth, n)]
        key = (group << 32) | following
        moved = np.argsort(key)
        key, at = key[moved], at[moved]
        order[open_] = at  # groups keep their places: their ranks sort first
        new = np.r_[True, key[1:] != key[:-1]]
        rank[at] = np.maximum.accumulate(np.where(new, open_, 0)) + 1
        open_ = open_[~(new & np.r_[new[1:], True])]
        depth *= 2
    return order


def common_prefixes(symbols: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray, cap: int) -> np.ndarray:
    """Common prefix of each suffix with its predecessor in ``order``, up to ``cap`` symbols.

    Kasai's rule: from one position to the next the common prefix shrinks by
    one at most.  It is followed in all runs ``[start, start + size)`` side by
    side; other positions get 0.
    """
    n = len(symbols)
    before = np.full(n, n, np.int64)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([symbols, np.zeros(cap + 1, symbols.dtype)])
    out, long = np.zeros(n, np.int32), np.zeros(len(starts), np.int64)
    for step in range(int(sizes.max(initial=0))):
        lanes = np.flatnonzero(sizes > step)
        here = starts[lanes] + step
        there, same = before[here], np.maximum(long[lanes] - 1, 0)
        same[there == n] = 0
        go = np.flatnonzero((there < n) & (same < cap))
        while len(go):
            far = np.maximum(here[go], there[go]) + same[go]
            go = go[(padded[here[go] + same[go]] == padded[there[go] + same[go]]) & (far < n)]
            same[go] += 1
            go = go[same[go] < cap]
        long[lanes] = same
        out[here] = same
    return out


def equal_windows(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Window positions in the runs, and a number for each that equal windows of ``length`` share."""
    order = suffix_array(symbols)
    prefix = common_prefixes(symbols, order, starts, sizes, length)
    inside = np.zeros(len(symbols) + 1, np.int32)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + sizes, -1)
    inside = np.cumsum(inside[:-1]) > 0
    # A window's group starts at the last suffix that has less than ``length`` in common with its
    # predecessor.  Positions outside the runs hold no whole window, so they never split a group.
    group = np.cumsum((prefix[order] < length) & inside[order])
    window = inside[order]
    return order[window], group[window]
