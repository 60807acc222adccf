"""Suffix arrays by induced sorting, and permuted longest common prefixes.

All steps work on whole NumPy arrays: the induction handles one symbol's
suffixes at a time, so the work per suffix does not run in Python.
"""

from __future__ import annotations

import numpy as np


def _smaller_than_next(s: np.ndarray) -> np.ndarray:
    """For each suffix, whether it is smaller than the one after it; the last symbol is the unique smallest."""
    n = len(s)
    changes = np.append(np.flatnonzero(s[:-1] != s[1:]), n - 1)
    at = changes[np.searchsorted(changes, np.arange(n))]
    smaller = s[at] < s[np.minimum(at + 1, n - 1)]
    smaller[-1] = True
    return smaller


def _dense(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def _leftmost_names(s: np.ndarray, smaller: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Order numbers of the substrings between neighbouring leftmost-smaller positions, both included."""
    lengths = np.append(np.diff(starts) + 1, 1)
    names, step = np.zeros(len(starts), np.int64), 6
    typed = (s.astype(np.int64) << 1 | smaller) + 1
    for done in range(0, int(lengths.max()), step):
        live = np.flatnonzero(lengths > done)
        key = np.zeros(len(starts), np.int64)
        for i in range(done, done + step):
            inside = live[lengths[live] > i]
            key <<= 10
            key[inside] |= typed[starts[inside] + i]
        names = _dense(names * (int(len(starts)) + 1) + _dense(key))
    return names


def _sorted_by_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of ``names``: names of pairs, of pairs of pairs and so on, until all differ."""
    n, span = len(names), 1
    while True:
        order = np.argsort(names, kind="stable")
        ranked = names[order]
        if (ranked[1:] != ranked[:-1]).all():
            return order
        following = np.zeros(n, np.int64)
        following[: n - span] = names[span:] + 1
        names = _dense(names * (n + 1) + following)
        span *= 2


def suffix_array(s: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order.

    ``s`` holds symbols from 0 to 510, the last of which is smaller than all others.
    """
    s = s.astype(np.int64)
    n = len(s)
    smaller = _smaller_than_next(s)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if not len(leftmost):
        return np.arange(n)[::-1].copy()
    leftmost = leftmost[_sorted_by_names(_leftmost_names(s, smaller, leftmost))]

    sizes = np.bincount(s)
    ends = np.cumsum(sizes)
    begins = ends - sizes
    symbols = np.flatnonzero(sizes)
    found = np.full(n, -1, np.int64)
    seeds = np.split(leftmost[np.argsort(s[leftmost], kind="stable")], np.cumsum(np.bincount(s[leftmost], minlength=len(sizes)))[:-1])

    def place(at: np.ndarray, free: np.ndarray, step: int) -> None:
        """Put suffixes at the next free places of their symbols, in order."""
        symbol = s[at]
        order = np.argsort(symbol, kind="stable")
        at, symbol = at[order], symbol[order]
        new = np.flatnonzero(np.append(True, symbol[1:] != symbol[:-1]))
        counts = np.diff(np.append(new, len(at)))
        nth = np.arange(len(at)) - np.repeat(new, counts)
        found[free[symbol] + step * nth] = at
        free[symbol[new]] += step * counts

    def before(at: np.ndarray, kind: bool) -> np.ndarray:
        at = at[at > 0] - 1
        return at[smaller[at] == kind]

    # Larger suffixes from left to right, then smaller ones from right to left.
    heads = begins.copy()
    for c in symbols:
        low = begins[c]
        while low < heads[c]:
            low, high = heads[c], (low, heads[c])
            if len(at := before(found[high[0] : high[1]], False)):
                place(at, heads, 1)
        if len(seeds[c]) and len(at := before(seeds[c], False)):
            place(at, heads, 1)
    tails = ends - 1
    found[0] = n - 1  # the last symbol alone is the smallest suffix
    tails[s[-1]] -= 1
    for c in symbols[::-1]:
        high = ends[c] - 1
        while high > tails[c]:
            high, span = tails[c], (tails[c] + 1, high + 1)
            if len(at := before(found[span[0] : span[1]][::-1], True)):
                place(at, tails, -1)
        if len(at := before(found[begins[c] : heads[c]][::-1], True)):
            place(at, tails, -1)
    return found


def permuted_common_prefixes(s: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """For each suffix, in text order, the symbols it shares with the suffix before it in ``order``.

    Only suffixes whose left neighbour differs are compared; the others share
    one symbol less than the suffix to their left.  Comparison stops once a
    prefix, and so those that follow from it, is known up to ``limit``.
    """
    n = len(s)
    previous = np.full(n, -1, np.int64)
    previous[order[1:]] = order[:-1]
    at = np.arange(n)
    follows = (at > 0) & (previous > 0)
    follows[follows] = s[at[follows] - 1] == s[previous[follows] - 1]
    # A run of following suffixes may be longer than the limit: compare anew within it.
    heads = np.flatnonzero(~follows | (at % limit == 0))
    shared = np.zeros(len(heads), np.int64)
    live = np.flatnonzero(previous[heads] >= 0)
    a, b = heads[live], previous[heads[live]]
    for _ in range(2 * limit):
        inside = (a < n) & (b < n)
        equal = inside.copy()
        equal[inside] = s[a[inside]] == s[b[inside]]
        live, a, b = live[equal], a[equal] + 1, b[equal] + 1
        if not len(live):
            break
        shared[live] += 1
    prefixes = np.zeros(n, np.int64)
    lead = np.searchsorted(heads, at, "right") - 1
    return np.maximum(shared[lead] - (at - heads[lead]), prefixes)
