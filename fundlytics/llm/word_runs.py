"""Stretches of text that repeat the same words over and over.

A run is a stretch of words with a period: words that many places apart are
equal.  Runs are found through the squares (the same words twice in a row) at
their right ends, with an enhanced suffix array over word numbers.  In an
interval of suffixes that share a prefix of ``depth`` words, two suffixes
``depth`` apart begin a square.  Only the suffixes outside the interval's
largest child are looked up, in both directions, in the inverse suffix array;
so all squares that the next word breaks are found in O(n log n) steps without
a tree.  Rotating such a square to the left as long as the words agree gives
the run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundlytics.llm.frames import texts

MIN_WORDS = 24
MIN_REPEATS = 3
# Words whose suffixes are sorted together, and suffixes looked up at once.
BATCH_WORDS = 400_000
LOOKUPS = 2_000_000
# Words compared for all squares together before the rest is done one square at a time.
SHORT = 16


def suffix_ranks(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, rank) of the suffixes of several documents, each document's suffixes by themselves.

    ``words`` holds word numbers from 0, ``ends`` the end of each word's
    document.  A suffix that ends sorts before those that go on.  Only
    suffixes that are still equal are compared further, twice as far each time.
    """
    n = len(words)
    key = ends * (int(words.max(initial=0)) + 1) + words
    order = np.argsort(key, kind="stable")
    key = key[order]
    rank = np.empty(n, np.int64)
    places, at, span = np.arange(n), order, 1
    while True:
        new = np.append(True, key[1:] != key[:-1])[: len(key)]
        rank[at] = places[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        tied = ~(new & np.append(new[1:], True)[: len(new)])
        if not tied.any():
            return order, rank
        places, at = places[tied], at[tied]
        inside = at + span < ends[at]
        following = np.where(inside, rank[np.minimum(at + span, n - 1)] + 1, 0)
        key = rank[at] * (n + 1) + following
        again = np.argsort(key, kind="stable")
        at, key = at[again], key[again]
        order[places] = at
        span *= 2


def _equal_ahead(words: np.ndarray, a: int, b: int, end: int) -> int:
    """Words that the suffixes at a < b share, b's ending at ``end``."""
    done, step = 0, 64
    while b + done < end:
        size = min(step, end - b - done)
        other = np.flatnonzero(words[a + done : a + done + size] != words[b + done : b + done + size])
        if len(other):
            return done + int(other[0])
        done, step = done + size, 4 * step
    return done


def _equal_behind(words: np.ndarray, at: int, period: int, begin: int) -> int:
    """The first word from which on each word up to ``at`` equals the one a period later."""
    step = 64
    while at > begin:
        low = max(begin, at - step)
        other = np.flatnonzero(words[low:at] != words[low + period : at + period])
        if len(other):
            return low + int(other[-1]) + 1
        at, step = low, 4 * step
    return at


def common_prefixes(words: np.ndarray, begins: np.ndarray, ends: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place of ``order``, the words its suffix shares with the one before it in the same document.

    A suffix shares one word less than the suffix to its left if the words
    before it and before its neighbour agree; only the others are compared.
    """
    n = len(words)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    before[(before >= 0) & (ends[before] != ends)] = -1
    at = np.arange(n)
    follows = (before > begins) & (at > begins)
    follows[follows] = words[at[follows] - 1] == words[before[follows] - 1]
    heads = np.flatnonzero(~follows)
    shared = np.zeros(len(heads), np.int64)
    live = np.flatnonzero(before[heads] >= 0)
    for _ in range(SHORT):
        a, b = heads[live] + shared[live], before[heads[live]] + shared[live]
        inside = np.maximum(a, b) < ends[heads[live]]
        live = live[inside][words[a[inside]] == words[b[inside]]]
        shared[live] += 1
    for i in live:
        a, b = sorted((int(heads[i]), int(before[heads[i]])))
        shared[i] = SHORT + _equal_ahead(words, a + SHORT, b + SHORT, int(ends[a]))
    lead = np.searchsorted(heads, at, "right") - 1
    return (shared[lead] - (at - heads[lead]))[order]


def prefix_intervals(shared: np.ndarray) -> np.ndarray:
    """Rows (first, last, depth, largest child's first, its last) of all intervals with a common prefix."""
    found, depths, firsts, largest = [], [0], [0], [(0, 0)]
    # Places without a common prefix only close what is open before them.
    open_at = np.flatnonzero(shared > 0)
    closing = np.setdiff1d(open_at + 1, open_at, assume_unique=True)
    steps = np.union1d(open_at, closing)
    for k, depth in zip(steps.tolist(), np.append(shared, 0)[steps].tolist()):
        first, child = k - 1, (k - 1, k - 1)
        while depth < depths[-1]:
            first, big = firsts.pop(), largest.pop()
            child = (first, k - 1)
            found.append((first, k - 1, depths.pop(), *big))
            if depth <= depths[-1] and child[1] - child[0] > largest[-1][1] - largest[-1][0]:
                largest[-1] = child
        if depth > depths[-1]:
            depths.append(depth)
            firsts.append(first)
            largest.append(child)
    return np.array(found, np.int64).reshape(-1, 5)


def _last_squares(words: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, period) of the squares that the next word breaks."""
    order, rank = suffix_ranks(words, ends)
    intervals = prefix_intervals(common_prefixes(words, begins, ends, order))
    room = (ends - begins)[order[intervals[:, 0]]]
    intervals = intervals[MIN_REPEATS * intervals[:, 2] <= room]
    others = intervals[:, 1] - intervals[:, 0] - (intervals[:, 4] - intervals[:, 3])
    total = np.cumsum(others)
    starts, periods = [], []
    cuts = np.searchsorted(total, np.arange(0, int(total[-1]) if len(total) else 0, LOOKUPS), "right")
    for low, high in zip(cuts, np.append(cuts[1:], len(intervals))):
        first, last, depth, big_first, big_last = np.repeat(intervals[low:high], others[low:high], axis=0).T
        nth = np.arange(len(first)) - np.repeat(np.cumsum(others[low:high]) - others[low:high], others[low:high])
        place = first + nth
        place += np.where(place >= big_first, big_last - big_first + 1, 0)
        at = order[place]
        for a in (at, at - depth):
            b = a + depth
            ok = (a >= begins[at]) & (b < ends[at])
            a, b, d = a[ok], b[ok], depth[ok]
            other = rank[np.where(at[ok] == a, b, a)]
            ok = (other >= first[ok]) & (other <= last[ok])
            a, b, d = a[ok], b[ok], d[ok]
            ok = b + d == ends[b]
            ok[~ok] = words[(b + d)[~ok]] != words[b[~ok]]
            starts.append(a[ok])
            periods.append(d[ok])
    if not starts:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(starts), np.concatenate(periods)


def word_runs(words: np.ndarray, sizes: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs of documents that lie one after the other, by end and period.

    ``words`` holds word numbers, ``sizes`` the words of each document.  A run
    has at least ``min_words`` words and three periods, and its smallest period.
    """
    ends = np.repeat(np.cumsum(sizes), sizes)
    begins = ends - np.repeat(sizes, sizes)
    start, period = _last_squares(words, begins, ends)
    need = np.maximum(min_words, MIN_REPEATS * period) - 2 * period
    for back in range(1, SHORT + 1):
        ok = need < back
        longer = ~ok & (start - back >= begins[start])
        ok[longer] = words[start[longer] - back] == words[start[longer] - back + period[longer]]
        start, period, need = start[ok], period[ok], need[ok]
    runs, end, reach = [], start + 2 * period, {}
    for i in np.lexsort((period, end)).tolist():
        a, p, e = int(start[i]), int(period[i]), int(end[i])
        # A longer period inside a run is a multiple of the run's own.
        if a >= reach.get(e, e):
            continue
        first = reach[e] = _equal_behind(words, a, p, int(begins[a]))
        if e - first >= max(min_words, MIN_REPEATS * p):
            runs.append((first, e - first, p))
    return runs


def collapse_word_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, n_words, runs, text) per row; the text has each run reduced to its first period.

    ``runs`` is an array of (start, length, period) in words, by start and
    period.  The words kept are joined by single spaces.  Null and empty texts
    and texts without words have no runs and an empty text; repeated rows are
    treated one by one; an empty table gives no rows.
    """
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])), pa.string()]

    def reduced(ids: list, split: list[list[bytes]]) -> pa.RecordBatch:
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        flat = [w for words in split for w in words]
        numbers = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        begins = np.cumsum(sizes) - sizes
        runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
        for start, length, period in word_runs(numbers, sizes, min_words) if flat else []:
            owner = int(np.searchsorted(begins, start, "right")) - 1
            runs[owner].append((start - int(begins[owner]), length, period))
        left = []
        for words, own in zip(split, runs):
            own.sort(key=lambda r: (r[0], r[2]))
            if own:
                kept = np.ones(len(words), bool)
                for start, length, period in own:
                    kept[start + period : start + length] = False
                words = [words[i] for i in np.flatnonzero(kept)]
            left.append(b" ".join(words).decode())
        named = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip((ids, sizes, named, left), kinds)], ["doc_id", "n_words", "runs", "text"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, split, size = [], [], 0
        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                words = (value.as_py() or b"").split()
                if size and size + len(words) > BATCH_WORDS:
                    yield reduced(ids, split)
                    ids, split, size = [], [], 0
                ids.append(doc_id)
                split.append(words)
                size += len(words)
        yield reduced(ids, split)

    return texts(docs).mapInArrow(
        run, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    )
