"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits.  It is cut into three segments of 22, 21 and 21
bits.  Two fingerprints that differ in at most four bits have two segments
that differ in at most two bits together (the four errors cannot all avoid
the worst segment).  The binary Golay code is perfect: every 23-bit word lies
within three bits of exactly one of 4096 code words.  A segment's keys are all
code words within four bits of it, six at most; two segments up to two bits
apart always share one, namely the code word nearest to a word between them.
A pair of such keys, one for each of two segments, is what fingerprints are
joined on; every candidate is then verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlytics.llm.components import connected_components
from fundlytics.llm.frames import stored, texts

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Bit offset of each segment of the fingerprint, and its width.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1 generates the (23, 12) Golay code.
GOLAY_GENERATOR = 0b110001110101
# Groups of up to this many fingerprints under one key are compared all at
# once; larger ones one fingerprint at a time against those not yet linked.
DENSE_GROUP = 64


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text, A-Z in lower case; 0 for a text without words.

    A bit is 1 if it is set in over half of the XXH64 hashes of the word
    shingles, repeats included; a text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    count = len(words) - span + 1
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts[:count].tolist(), ends[span - 1 :].tolist())), np.uint64, count
    )
    set_bits = np.zeros(64, np.int64)
    for at in range(0, count, 65536):
        block = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += block.sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * set_bits > count, bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, fp) per document, the fingerprint as a signed 64-bit integer; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).cast(pa.binary())
            found = np.fromiter((fingerprint(v.as_py() or b"", shingle) for v in values), np.uint64, len(values))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found.view(np.int64))], ["doc_id", "text_hash", "fp"])

    hashed = texts(docs).withColumn("text_hash", F.xxhash64("text"))
    return hashed.mapInArrow(run, "doc_id bigint, text_hash bigint, fp bigint")


@cache
def nearest_codeword() -> np.ndarray:
    """For each 23-bit word the index of the Golay code word within three bits of it."""
    data = np.arange(4096, dtype=np.uint32)
    words = np.zeros(4096, np.uint32)
    for bit in range(12):
        words ^= np.where(data >> bit & 1, np.uint32(GOLAY_GENERATOR << bit), np.uint32(0))
    single = np.uint32(1) << np.arange(23, dtype=np.uint32)
    two = np.unique(single[:, None] ^ single[None, :])
    errors = np.unique((two[:, None] ^ np.append(single, np.uint32(0))[None, :]).ravel())
    errors = errors[np.bitwise_count(errors) <= 3]
    table = np.empty(1 << 23, np.uint16)
    for error in errors:
        table[words ^ error] = data
    return table


def segment_keys(segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(keys, valid), both n x 6: the code words within four bits of each 23-bit word."""
    table = nearest_codeword()
    flips = np.append(np.uint32(0), np.uint32(1) << np.arange(23, dtype=np.uint32))
    found = np.sort(table[segment[:, None] ^ flips[None, :]], axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    order = np.argsort(~new, axis=1, kind="stable")[:, :6]
    return np.take_along_axis(found, order, 1), np.take_along_axis(new, order, 1)


def golay_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(key, position) rows: all join keys of the fingerprints, from each pair of segments."""
    parts = [segment_keys(((fps >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.uint32)) for at, width in SEGMENTS]
    keys, owners = [], []
    for number, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        both = parts[a][1][:, :, None] & parts[b][1][:, None, :]
        key = (number << 24) | (parts[a][0][:, :, None].astype(np.int64) << 12) | parts[b][0][:, None, :]
        keys.append(key[both])
        owners.append(np.nonzero(both)[0])
    return np.concatenate(keys), np.concatenate(owners)


def _spanning_links(key: np.ndarray, fp: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of each key as its close pairs do, one per fingerprint at most.

    ``key`` is sorted and complete: no key continues elsewhere.
    """
    n = len(key)
    label = np.arange(n)
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    sizes = np.diff(np.append(starts, n))
    left, right = [], []
    small = np.repeat(sizes <= DENSE_GROUP, sizes)
    for step in range(1, min(int(sizes.max(initial=1)), DENSE_GROUP)):
        at = np.flatnonzero((key[step:] == key[:-step]) & small[step:])
        if not len(at):
            break
        at = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= max_bits]
        left.append(at)
        right.append(at + step)
    for start, size in zip(starts[sizes > DENSE_GROUP], sizes[sizes > DENSE_GROUP]):
        rest = np.arange(start, start + size)
        while len(rest):
            seed, rest = rest[0], rest[1:]
            frontier = [seed]
            while frontier and len(rest):
                close = np.bitwise_count(fp[rest] ^ fp[frontier.pop()]) <= max_bits
                label[rest[close]] = seed
                frontier.extend(rest[close].tolist())
                rest = rest[~close]
    if left:
        a, b = np.concatenate(left), np.concatenate(right)
        while True:
            low = np.minimum(label[a], label[b])
            before = label.copy()
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
            if (before == label).all():
                break
    linked = np.flatnonzero(label != np.arange(n))
    return fp[linked], fp[label[linked]]


def close_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(u, v): links between distinct fingerprints that differ in at most ``max_bits`` (up to 4) bits.

    Not every close pair is listed, but any two close fingerprints are
    connected by the links returned.
    """
    if max_bits > MAX_BITS:
        raise ValueError("the keys find fingerprints up to four bits apart")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(every), 4096):
                fps = every[at : at + 4096]
                key, owner = golay_keys(fps)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(fps[owner].view(np.int64))], ["key", "fp"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A key's rows are neighbours; the last key of a batch waits for the next.
        def found(key, fp):
            u, v = _spanning_links(key, fp.view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])

        open_key, open_fp = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for batch in batches:
            key, fp = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            if not len(key):
                continue
            if key[0] == key[-1] and len(open_key[-1]) and open_key[-1][-1] == key[0]:
                open_key.append(key)
                open_fp.append(fp)
                continue
            key, fp = np.concatenate([*open_key, key]), np.concatenate([*open_fp, fp])
            cut = int(np.searchsorted(key, key[-1]))
            yield found(key[:cut], fp[:cut])
            open_key, open_fp = [key[cut:]], [fp[cut:]]
        yield found(np.concatenate(open_key), np.concatenate(open_fp))

    # A fingerprint gives some eighty keys: deal them out by what they become, not by how small they are.
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = nodes.select("fp").repartition(tasks, "fp").mapInArrow(keyed, "key bigint, fp bigint")
    return keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "u bigint, v bigint").distinct()


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near copies, with all its columns: the one with the smallest doc_id.

    Rows are told apart by doc_id and text, so different texts under one
    doc_id are judged one by one.  Rows without a doc_id come last; null and
    empty texts are copies of each other; repeated rows leave one.
    """
    place = F.struct(F.col("doc_id").isNull().alias("last"), F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    kept = near_duplicates(docs, shingle, max_bits).groupBy("group").agg(F.min(place).alias("_first")).select("_first._id", "_first._hash")
    hashed = docs.withColumn("_text", F.xxhash64("text"))
    same = hashed["doc_id"].eqNullSafe(kept["_id"]) & (hashed["_text"] == kept["_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_text"]).drop("_text")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id, group, text_hash) per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest doc_id that links reach, the
    document itself included.  Null and empty texts and texts without words
    share the fingerprint zero and are linked like any other.  A null doc_id
    takes part but is never a component's smallest.  ``group`` tells components
    apart also where one doc_id has several texts.  Repeated rows give
    repeated rows; an empty table gives none.
    """
    prints = stored(fingerprints(docs, shingle))
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_links(nodes, max_bits))
    member = nodes.join(roots, nodes.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labelled = member.join(smallest, "root").select("fp", "component_id", "root")
    return prints.join(labelled, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", F.col("root").alias("group"), "text_hash"
    )
