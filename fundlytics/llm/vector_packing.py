"""Packing tokenized documents into training sequences, best fit in several dimensions.

A sequence has three capacities: tokens, documents and attention cost (the
sum of squared lengths).  Pieces go in by descending length, each into the
open sequence that it fills best: the smallest weighted norm of what is left,
among those where all three capacities suffice.

Pieces of equal length are interchangeable.  So the packing is computed from
the number of pieces of each length, a table no longer than a sequence, and
sequences filled alike are kept as one group.  Which piece takes which place
follows from its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlytics.llm.frames import stored, texts
from fundlytics.llm.tokenizing import definition_of, tokenizer_of

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
# Words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
# Bytes of text whose new words are tokenized together.
TEXT_BYTES = 4_000_000
# Stands between words that are tokenized as one text.
MARK = "\x01"


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold, and how much each kind of room counts when sequences are compared."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


@dataclass(frozen=True)
class Places:
    """Places for pieces of one length: ``each`` neighbours in each of ``count`` sequences from ``sequence`` on."""

    length: int
    first_rank: int
    each: int
    count: int
    sequence: int
    offset: int


def best_fit(histogram: dict[int, int], capacity: Capacity = Capacity()) -> list[Places]:
    """Pack ``histogram`` (pieces of each length) and return the places in rank order for each length.

    Filling a sequence makes it the best fit for the next piece of the same
    length, so it takes as many as it can before another sequence is used.
    """
    total = np.array([capacity.tokens, capacity.documents, capacity.attention], np.int64)
    weights = np.array(capacity.weights) / total.astype(float) ** 2
    room = np.empty((0, 3), np.int64)  # of each group of sequences filled alike
    first, count = np.empty(0, np.int64), np.empty(0, np.int64)
    places: list[Places] = []
    sequences = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        need = np.array([length, 1, length * length], np.int64)
        if (need > total).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        while left:
            fits = np.flatnonzero((room >= need).all(axis=1))
            if len(fits):
                group = fits[np.argmin(((room[fits] - need) ** 2 * weights).sum(axis=1))]
                start, size, free = int(first[group]), int(count[group]), room[group].copy()
                room, first, count = (np.delete(a, group, 0) for a in (room, first, count))
            else:
                start, free = sequences, total
                size = -(-left // int((total // need).min()))
                sequences += size
            each = int((free // need).min())
            # Full sequences first, then at most one with the rest; what is not used stays as it was.
            for take, used in ((each, min(size, left // each)), (left % each if left // each < size else 0, 1)):
                if take and used:
                    places.append(Places(length, rank, take, used, start, int(total[0] - free[0])))
                    room = np.vstack([room, free - take * need])
                    first, count = np.append(first, start), np.append(count, used)
                    rank, left, start, size = rank + take * used, left - take * used, start + used, size - used
            if size:
                room, first, count = np.vstack([room, free]), np.append(first, start), np.append(count, size)
    return places


@cache
def _known_words(definition: str) -> dict[bytes, bytes]:
    """The remembered ids of words; a Python worker keeps them from one task to the next."""
    return {}


def ids_of_each(tokenizer: Tokenizer, words: list[bytes]) -> list[bytes]:
    """The token ids of each word, as packed unsigned 32-bit integers.

    One text of many words takes about half the time of many texts.  The ids
    are cut at the marks; if there are more marks than were put in, some word
    holds one, and each word is tokenized by itself.
    """
    encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    if not words:
        return []
    mark, ids = encode([MARK, f" {MARK} ".join(w.decode("utf-8") for w in words)])
    packed = np.array(ids, "<u4")
    cuts = np.flatnonzero(packed == mark[0]) if len(mark) == 1 else ()
    if len(cuts) != len(words) - 1:
        return [np.array(found, "<u4").tobytes() for found in encode([w.decode("utf-8") for w in words])]
    whole, ends = packed.tobytes(), [*(4 * cuts).tolist(), 4 * len(packed)]
    return [whole[start:end] for start, end in zip([0, *(end + 4 for end in ends)], ends)]


def _in_parts(values: Iterable[bytes]) -> Iterator[list[bytes]]:
    """The values in lists of about TEXT_BYTES."""
    part, size = [], 0
    for value in values:
        part.append(value)
        size += len(value)
        if size >= TEXT_BYTES:
            yield part
            part, size = [], 0
    yield part


def _ids_of_words(definition: str):
    """A function from texts as bytes to their token ids as packed unsigned 32-bit integers.

    The tokenizer drops white space and never merges across it, so each word
    can be tokenized once and remembered.
    """
    tokenizer, known = tokenizer_of(definition), _known_words(definition)

    def ids(values: Iterable[bytes]) -> Iterator[bytes]:
        for part in _in_parts(values):
            texts_words = [value.split() for value in part]
            met = set().union(*texts_words)
            new = list(met.difference(known))
            if new and len(known) > REMEMBERED_WORDS:
                known.clear()
                new = list(met)
            known.update(zip(new, ids_of_each(tokenizer, new)))
            for words in texts_words:
                yield b"".join(map(known.__getitem__, words))

    return ids


def token_pieces(docs: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize each document, end it with id 0 and cut it into pieces of at most ``longest`` tokens.

    Besides the pieces (doc_id, piece, start, length, ids_crc32) the columns
    ``task`` and ``nth`` number the pieces of equal length within a task.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer_file))
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, task = _ids_of_words(definition.value), TaskContext.get().partitionId()
        met = [0] * (longest + 1)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            values = (v.as_py() or b"" for v in batch.column(1).cast(pa.binary()))
            rows = []
            for doc_id, ids in zip(doc_ids, ids_of(values)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * longest)):
                    part = ids[at : at + 4 * longest]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, met[length]))
                    met[length] += 1
            columns = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return texts(docs).mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: Capacity = Capacity()) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    ``start`` is where the piece begins in its document, ``offset`` where it
    lies in its sequence; sequences have no gaps.  Only documents longer than
    a sequence are cut.  A null text counts as empty and has one token, the
    end mark; repeated rows are packed like any others; an empty table gives
    no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, capacity.tokens))
    by_task = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("n")))
    lengths = by_task.groupBy("length").agg(F.sum("n").alias("n"))  # at most as many rows as a sequence has tokens
    plan = docs.sparkSession.sparkContext.broadcast(best_fit({r.length: r.n for r in lengths.collect()}, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(
            [(p.length, p.first_rank, p.each, p.sequence, p.offset) for p in plan.value], np.int64
        ).reshape(-1, 5)
        runs = {int(n): table[table[:, 0] == n] for n in np.unique(table[:, 0])}
        for batch in batches:
            length, rank = (batch.column(i).to_numpy(zero_copy_only=False) for i in (3, 5))
            sequence, offset = np.empty(len(rank), np.int64), np.empty(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            cuts = np.flatnonzero(np.diff(length[order])) + 1
            for own in np.split(order, cuts) if len(order) else ():
                run = runs[int(length[own[0]])]
                run = run[np.searchsorted(run[:, 1], rank[own], "right") - 1]
                nth = rank[own] - run[:, 1]
                sequence[own] = run[:, 3] + nth // run[:, 2]
                offset[own] = run[:, 4] + nth % run[:, 2] * length[own]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"]
            )

    return ranked.mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )
