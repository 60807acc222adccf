"""Removal of every byte inside a 100-byte string that also starts earlier in the corpus.

Equal strings have to meet in one place to be compared.  Each 100-byte window
has an anchor: of the 32-byte strings inside it, the one with the smallest
hash.  Equal windows have equal anchors.  Neighbouring windows with the same
anchor form a passage of 100 to 168 bytes, and passages are brought together
by their anchors.  Passages that are equal as a whole are represented by the
earliest one.  Where different passages share an anchor, their texts form the
shards of a suffix array: sorted by induction, windows with a common prefix of
100 bytes are neighbours, and all but the earliest are removed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlytics.llm.frames import stored, texts
from fundlytics.llm.suffix_array import permuted_common_prefixes, suffix_array

LENGTH = 100
ANCHOR = 32
# Windows hashed at once, and bytes of passages in one suffix array.
HASHED_WINDOWS = 1 << 20
SHARD_BYTES = 1 << 20
# Passages that a task compares among themselves before they are sent.
ROWS_COMPARED = 400_000
_BYTE_CODES = np.random.default_rng(3).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_BITS = 21


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of two neighbouring strings from theirs."""
    c = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ (b >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    c ^= c >> np.uint64(29)
    return c


def passages(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, passage hash, start, number of windows) of all passages, for some windows at a time."""
    for first in range(0, len(text) - LENGTH + 1, HASHED_WINDOWS):
        h = _BYTE_CODES[np.frombuffer(text[first : first + HASHED_WINDOWS + LENGTH - 1], np.uint8)]
        n, size = len(h) - LENGTH + 1, 1
        while size < ANCHOR:
            h = _joined(h[:-size], h[size:])
            size *= 2
        # The place in the low bits makes the leftmost of equal anchors the smallest.
        least = (h >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | np.arange(len(h), dtype=np.uint64)
        width, candidates = 1, LENGTH - ANCHOR + 1
        while 2 * width <= candidates:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[candidates - width :][:n])
        place = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        counts = np.diff(np.append(starts, n))
        double = _joined(h[:-ANCHOR], h[ANCHOR:])
        window = lambda at: _joined(double[at], double[at + LENGTH - 2 * ANCHOR])
        whole = _joined(window(starts), window(starts + counts - 1)) + counts.astype(np.uint64)
        yield h[place[starts]].view(np.int64), whole.view(np.int64), starts + first, counts


def _batch(columns: list, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def _known_repeats(rows: np.ndarray) -> np.ndarray:
    """Mark the rows (anchor, passage, doc_id, start, n) whose passage stands earlier among them.

    One place before them is enough to remove them, so they need not meet the
    others: n becomes negative and the anchor a scattered one.  A passage that
    fills the corpus so reaches its task once for each call at most.
    """
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    begins = np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1))
    first = np.maximum.accumulate(np.where(begins, np.arange(len(rows)), 0))
    repeat = (rows[:, 2:4] != rows[first, 2:4]).any(axis=1)
    scattered = _joined(rows[repeat, 2].view(np.uint64), rows[repeat, 3].view(np.uint64))
    rows[repeat, 0] = scattered.view(np.int64)
    rows[repeat, 4] *= -1
    return rows


def _compare_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, passage, doc_id and start: repeats, and firsts that share their anchor.

    Repeats of an equal passage get ``shared`` false, as do those known before
    (n negative).  The first of each passage is passed on, with ``shared``
    true, if its anchor has another one.
    """
    names = ["anchor", "doc_id", "start", "n", "shared"]
    held = None  # the last row that began a passage, and whether it was passed on
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(5)], axis=1)
        if held is not None:
            rows = np.vstack([held[0], rows])
        anchor, whole = rows[:, 0], rows[:, 1]
        begins = np.append(True, (anchor[1:] != anchor[:-1]) | (whole[1:] != whole[:-1]))
        first = np.maximum.accumulate(np.where(begins, np.arange(len(rows)), 0))
        known = rows[:, 4] < 0
        repeat = known | (rows[:, 2:4] != rows[first, 2:4]).any(axis=1)
        firsts = np.flatnonzero(begins)
        same = anchor[firsts[1:]] == anchor[firsts[:-1]]
        shares = np.append(False, same) | np.append(same, False)
        shares &= ~known[firsts]
        if held is not None:
            shares[0] &= not held[1]
            repeat[0] = False
        chosen = np.sort(np.concatenate([np.flatnonzero(repeat), firsts[shares]]))
        passed_on = bool(shares[-1]) or (held is not None and len(firsts) == 1 and held[1])
        held = (rows[firsts[-1]], passed_on)
        out = rows[chosen]
        yield _batch([out[:, 0], out[:, 2], out[:, 3], np.abs(out[:, 4]), ~repeat[chosen]], names)


def repeated_windows(pieces: list[bytes], doc_ids: np.ndarray, starts: np.ndarray, length: int = LENGTH) -> list[tuple[int, int, int]]:
    """(doc_id, start, end) of the windows in the pieces that are equal to an earlier one, neighbours joined.

    Each piece lies at ``starts`` in its document.
    """
    # Symbols: 0 ends the shard, 1 a piece, and byte b is b + 2.
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces)) + 1
    symbols = np.ones(int(sizes.sum()) + 1, np.int64)
    symbols[-1] = 0
    owner = np.repeat(np.arange(len(pieces)), sizes)
    begins = np.cumsum(sizes) - sizes
    inside = np.arange(len(owner)) - begins[owner]
    symbols[:-1][inside < sizes[owner] - 1] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + 2
    order = suffix_array(symbols)
    common = permuted_common_prefixes(symbols, order, length)
    # Only starts of whole windows count; equal ones are neighbours in the order.
    whole = np.append(inside <= sizes[owner] - 1 - length, False)
    group = np.cumsum(common[order] < length)
    keep = whole[order]
    at, group = order[keep], group[keep]
    if not len(at):
        return []
    place = starts[owner[at]] + inside[at]
    doc = doc_ids[owner[at]]
    ranked = np.lexsort((place, doc, group))
    at, group, place, doc = at[ranked], group[ranked], place[ranked], doc[ranked]
    head = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(at)), 0))
    later = np.sort(at[(doc != doc[head]) | (place != place[head])])
    if not len(later):
        return []
    cut = np.flatnonzero(np.append(True, (np.diff(later) != 1) | (owner[later[1:]] != owner[later[:-1]])))
    low, high = later[cut], later[np.append(cut[1:], len(later)) - 1]
    own = owner[low]
    return list(zip(doc_ids[own].tolist(), (starts[own] + inside[low]).tolist(), (starts[own] + inside[high] + length).tolist()))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): bytes to remove; stretches may overlap. Rows without a doc_id are not compared."""
    known = texts(docs).where("doc_id IS NOT NULL AND text IS NOT NULL")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def sent() -> pa.RecordBatch:
            rows = _known_repeats(np.concatenate(waiting)) if waiting else np.empty((0, 5), np.int64)
            return _batch(list(rows.T.copy()), ["anchor", "whole", "doc_id", "start", "n"])

        for batch in batches:
            for doc_id, value in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                for anchor, whole, start, n in passages(value.as_py()):
                    waiting.append(np.stack([anchor, whole, np.full(len(n), doc_id), start, n], axis=1))
                    size += len(n)
                    if size >= ROWS_COMPARED:
                        yield sent()
                        waiting, size = [], 0
        yield sent()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, value, wanted in zip(*(c for c in (batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2)))):
                text = value.as_py()
                rows += [(w["anchor"], doc_id, w["start"], text[w["start"] : w["start"] + w["n"] + LENGTH - 1]) for w in wanted.as_py()]
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield _batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["anchor", "doc_id", "start", "piece"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One suffix array for the passages of some anchors; an anchor's passages stay together."""

        def found() -> pa.RecordBatch:
            rows = repeated_windows(pieces, np.array(ids, np.int64), np.array(starts, np.int64)) if pieces else []
            return _batch([pa.array(c, pa.int64()) for c in list(zip(*rows)) or [()] * 3], ["doc_id", "start", "end"])

        pieces, ids, starts, size, last = [], [], [], 0, None
        for batch in batches:
            for anchor, doc_id, start, piece in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SHARD_BYTES and anchor != last:
                    yield found()
                    pieces, ids, starts, size = [], [], [], 0
                pieces.append(piece)
                ids.append(doc_id)
                starts.append(start)
                size, last = size + len(piece), anchor
        yield found()

    rows = known.mapInArrow(find, "anchor bigint, whole bigint, doc_id bigint, start bigint, n bigint")
    sorted_rows = rows.repartition("anchor").sortWithinPartitions("anchor", "whole", "doc_id", "start")
    compared = stored(
        sorted_rows.mapInArrow(_compare_passages, "anchor bigint, doc_id bigint, start bigint, n bigint, shared boolean")
    )
    wanted = compared.where("shared").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "n")).alias("wanted"))
    pieces = known.join(wanted, "doc_id").mapInArrow(cut, "anchor bigint, doc_id bigint, start bigint, piece binary")
    partial = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, "doc_id bigint, start bigint, end bigint")
    equal = compared.where("NOT shared").select("doc_id", "start", (F.col("start") + F.col("n") + LENGTH - 1).alias("end"))
    return equal.union(partial)


def without_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256 and ``removed``, the runs.

    Positions are bytes of the text in UTF-8.  A null text counts as empty;
    repeated rows with one doc_id are one place and lose the same bytes, as far
    as their texts reach; an empty table gives no rows.
    """
    stretches = repeated_stretches(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("s"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                text, runs = value.as_py() or b"", []
                if spans.is_valid:
                    start, end = (spans.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                    reach = np.maximum.accumulate(end)
                    cut = np.append(0, np.flatnonzero(start[1:] > reach[:-1]) + 1)
                    runs = zip(start[cut].tolist(), reach[np.append(cut[1:], len(end)) - 1].tolist())
                    # Another text under the same doc_id may be longer than this one.
                    runs = [(a, min(b, len(text))) for a, b in runs if a < len(text)]
                digest, at = hashlib.sha256(), 0
                for a, b in runs:
                    digest.update(text[at:a])
                    at = b
                digest.update(text[at:])
                rows.append((len(text), sum(b - a for a, b in runs), len(runs), digest.hexdigest(), [{"start": a, "end": b} for a, b in runs]))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [*[pa.int64()] * 3, pa.string(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"]
            yield _batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    return texts(docs).join(stretches, "doc_id", "left").mapInArrow(
        remove,
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, removed array<struct<start: bigint, end: bigint>>",
    )
