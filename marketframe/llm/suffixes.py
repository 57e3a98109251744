"""Suffix arrays by induced sorting, in whole-array steps."""

from __future__ import annotations

import numpy as np


def _smaller_than_next(t: np.ndarray) -> np.ndarray:
    """For each suffix, whether it sorts before the one that starts a place later; the last does."""
    change = np.sign(np.diff(t.astype(np.int64), append=np.iinfo(np.int64).max >> 1))
    last = np.where(change[::-1] != 0, np.arange(len(t)), -1)
    return (change[::-1][np.maximum.accumulate(last)] > 0)[::-1]


def _induce(t: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from ``seeds``, the leftmost-smaller ones in their order.

    Buckets are visited by first symbol, upwards for larger suffixes and downwards for
    smaller ones; all members of a bucket that are known place their predecessors at once.
    """
    sizes = np.bincount(t)
    end = np.cumsum(sizes)
    start = end - sizes
    sa = np.full(len(t), -1, np.int64)
    order = np.argsort(t[seeds], kind="stable")
    n_seeds = np.bincount(t[seeds], minlength=len(sizes))
    own_start = end - n_seeds
    where = np.arange(len(seeds)) - np.repeat(np.cumsum(n_seeds) - n_seeds, n_seeds) + np.repeat(own_start, n_seeds)
    sa[where] = seeds[order]

    def place(known: np.ndarray, wanted: bool, edge: np.ndarray, step: int) -> None:
        before = known[known > 0] - 1
        before = before[small[before] == wanted]
        if not len(before):
            return
        symbol = t[before]
        order = np.argsort(symbol, kind="stable")
        symbol, before = symbol[order], before[order]
        first = np.flatnonzero(np.concatenate([[True], symbol[1:] != symbol[:-1]]))
        count = np.diff(first, append=len(symbol))
        rank = np.arange(len(symbol)) - np.repeat(first, count)
        sa[edge[symbol] + step * rank] = before
        edge[symbol[first]] += step * count

    symbols = np.flatnonzero(sizes)
    head = start.copy()
    for c in symbols:
        at = start[c]
        while at < head[c]:
            at, known = head[c], sa[at : head[c]]
            place(known, False, head, 1)
        place(sa[own_start[c] : end[c]], False, head, 1)
    tail = end - 1
    for c in symbols[::-1]:
        at = end[c] - 1
        while at > tail[c]:
            at, known = tail[c], sa[tail[c] + 1 : at + 1][::-1]
            place(known, True, tail, -1)
        place(sa[start[c] : head[c]][::-1], True, tail, -1)
    return sa


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in order of their first ``depth`` symbols at least.

    Suffixes are classed as smaller or larger than their successor; the stretches between leftmost smaller
    ones are sorted by induction and named, the string of names is sorted in turn, here by
    doubling, and the order of all suffixes is induced from it.
    """
    symbol = np.uint16 if text.max(initial=0) < (1 << 16) - 1 else np.int64
    t = np.append(text.astype(symbol) + symbol(1), symbol(0))
    small = _smaller_than_next(t)
    left = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(left) < 2:
        return _induce(t, small, left)[1:]
    rough = _induce(t, small, left)
    is_left = np.zeros(len(t), bool)
    is_left[left] = True
    order = rough[is_left[np.maximum(rough, 0)] & (rough >= 0)]
    length = np.empty(len(t), np.int64)
    length[left] = np.diff(left, append=len(t) - 1) + 1
    a, b = order[:-1], order[1:]
    same = length[a] == length[b]
    open_ = np.flatnonzero(same)
    at = 0
    while len(open_):
        equal = t[a[open_] + at] == t[b[open_] + at]
        same[open_[~equal]] = False
        open_ = open_[equal]
        at += 1
        open_ = open_[length[a[open_]] > at]
    name = np.empty(len(t), np.int64)
    name[order] = np.concatenate([[0], np.cumsum(~same)])
    names = name[left]
    reach = 1
    while reach < depth and names.max() + 1 < len(names):
        later = np.concatenate([names[reach:] + 1, np.zeros(min(reach, len(names)), np.int64)])
        _, names = np.unique(names * (len(names) + 1) + later, return_inverse=True)
        reach *= 2
    return _induce(t, small, left[np.argsort(names, kind="stable")])[1:]


def shares_prefix(text: np.ndarray, sa: np.ndarray, length: int) -> np.ndarray:
    """For each place of ``sa`` but the first: whether the suffix shares ``length`` symbols with the one before.

    The common prefixes are worked out in text order and permuted back, as far as ``length``.
    """
    padded = np.concatenate([text.astype(np.uint8), np.zeros(length + 8, np.uint8)])
    words = np.lib.stride_tricks.as_strided(padded, (len(text) + length, 8), (1, 1)).copy().view(np.uint64).ravel()
    a, b = sa[:-1], sa[1:]
    same = np.flatnonzero(words[a] == words[b])
    for at in [*range(8, length - 8, 8), length - 8]:
        same = same[words[a[same] + at] == words[b[same] + at]]
    out = np.zeros(len(sa), bool)
    out[same + 1] = True
    return out
