"""Approximate nearest neighbours by cosine, with a forest of hash strings.

A tree gives each vector a string of symbols; a symbol names the axis, and its
side, that is closest to the vector after a random rotation.  The tree itself
is the sorted array of all strings: vectors below one node are neighbours in
it.  A search goes down every tree to the longest prefix that the query shares
with any string, and then up again in all trees at once, one symbol at a time,
until enough candidates are below the nodes reached.  At the root these are
all vectors.  Candidates are compared by their exact cosine.

Vectors are dealt to shards of a fixed size, each with its own forest, so
recall doesn't depend on the number of vectors.  Queries visit every shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 40
SYMBOLS = 4
# Different vectors that a query is compared with, at least, in each shard.
CANDIDATES = 2048
SHARD_ROWS = 16_384
# Axes that a symbol is chosen from; a symbol has eight bits.
MAX_AXES = 128
# Vectors hashed, and queries answered, at once.
BLOCK = 4096
# Single-precision cosines are off by less than this.
ROUNDING = 1e-5


def rotations(dimensions: int) -> Iterator[np.ndarray]:
    """Random rotations, the same ones for every shard; of long vectors only the first axes."""
    draw = np.random.default_rng(12)
    axes = min(dimensions, MAX_AXES)
    for _ in range(TREES * SYMBOLS):
        yield np.linalg.qr(draw.standard_normal((dimensions, axes)))[0].astype(np.float32)


def hash_strings(unit: np.ndarray) -> np.ndarray:
    """TREES x n strings of SYMBOLS symbols of unit vectors, the first symbol in the highest bits."""
    strings = np.zeros((TREES, len(unit)), np.uint32)
    for number, rotation in enumerate(rotations(unit.shape[1])):
        for at in range(0, len(unit), BLOCK):
            turned = unit[at : at + BLOCK] @ rotation
            axis = np.abs(turned).argmax(axis=1)
            side = np.take_along_axis(turned, axis[:, None], 1)[:, 0] > 0
            tree = strings[number // SYMBOLS, at : at + BLOCK]
            tree[:] = tree << np.uint32(8) | (2 * axis + side).astype(np.uint32)
    return strings


class Forest:
    """The sorted hash strings of some vectors, and the vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        # Repeated rows count once.
        kept = np.unique(np.column_stack([ids.astype(np.float64), vectors]), axis=0, return_index=True)[1]
        self.ids, self.vectors = ids[kept], vectors[kept]
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        self.unit = (self.vectors / self.norms[:, None]).astype(np.float32)
        strings = hash_strings(self.unit)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.strings = np.take_along_axis(strings, self.order, 1)

    def _below(self, strings: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
        """TREES x n bounds of the vectors that share the first ``symbols`` symbols with each query."""
        rest = np.uint32((1 << 8 * (SYMBOLS - symbols)) - 1)
        low = [np.searchsorted(tree, own & ~rest) for tree, own in zip(self.strings, strings)]
        high = [np.searchsorted(tree, own | rest, "right") for tree, own in zip(self.strings, strings)]
        return np.array(low), np.array(high)

    def _candidates(self, bounds: list[tuple[np.ndarray, np.ndarray]], query: int) -> np.ndarray:
        found = np.zeros(len(self.ids), bool)
        for low, high in bounds:
            for order, a, b in zip(self.order, low[:, query].tolist(), high[:, query].tolist()):
                found[order[a:b]] = True
            if np.count_nonzero(found) >= CANDIDATES:
                return np.flatnonzero(found)
        return np.arange(len(self.ids))

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        """(query id, vector id, cosine) of the ``k`` nearest found for each query, vectors of its own id left out."""
        norms = np.sqrt((vectors**2).sum(axis=1))
        unit = (vectors / norms[:, None]).astype(np.float32)
        strings = hash_strings(unit)
        bounds = [self._below(strings, symbols) for symbols in range(SYMBOLS, 0, -1)]
        for i, own in enumerate(ids.tolist()):
            near = self._candidates(bounds, i)
            near = near[self.ids[near] != own]
            about = self.unit[near] @ unit[i]
            if len(near) > k:
                near = near[about >= np.partition(about, -k)[-k] - ROUNDING]
            cosine = (self.vectors[near] * vectors[i]).sum(axis=1) / (self.norms[near] * norms[i])
            for j in np.lexsort((self.ids[near], -cosine))[:k]:
                yield own, int(self.ids[near[j]]), float(cosine[j])


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows, scaled by powers of two so that their squares neither vanish nor overflow."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1))[1][:, None])


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query, by cosine.

    A query's own id is left out; ties go to the smaller id; all are listed
    if there are fewer than ``k``.  Vectors that are null or zero, or hold
    null or non-finite components, take no part, nor do rows without an id.
    Vectors are only compared with those of the same length.  Repeated rows
    count once; different vectors under one id are all searched.  Empty tables
    give no rows.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("v"))
        return rows.where(F.col("vec_id").isNotNull() & F.forall("v", finite) & F.exists("v", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries).distinct()
    shards = max(1, ceil(rows.count() / shard_rows))
    deal = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    columns = lambda shard, is_query: [shard.alias("shard"), F.size("v").alias("n"), F.lit(is_query).alias("is_query"), "vec_id", "v"]
    dealt = rows.select(*columns(deal, False)).union(asked.select(*columns(every, True)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A shard's vectors come before its queries."""
        shard, waiting, forest = None, [], None
        for batch in batches:
            shards_of, lengths, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            changes = (np.diff(shards_of) != 0) | (np.diff(lengths) != 0) | (asks[1:] != asks[:-1])
            cuts = np.concatenate(([0], np.flatnonzero(changes) + 1, [len(asks)]))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if a == b:
                    continue
                if shard != (shards_of[a], lengths[a]):
                    shard, waiting, forest = (shards_of[a], lengths[a]), [], None
                ids, found = batch.column(3)[a:b].to_numpy(), _matrix(batch.column(4)[a:b])
                if not asks[a]:
                    waiting.append((ids, found))
                    continue
                if forest is None and waiting:
                    forest = Forest(*(np.concatenate(x) for x in zip(*waiting)))
                for at in range(0, b - a if forest else 0, BLOCK):
                    near = list(forest.nearest(ids[at : at + BLOCK], found[at : at + BLOCK], k))
                    kinds = (pa.int64(), pa.int64(), pa.float64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(list(zip(*near)) or [()] * 3, kinds)], ["query_id", "vec_id", "score"]
                    )

    keys = ["shard", "n"]
    found = dealt.repartition(*keys).sortWithinPartitions(*keys, "is_query").mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
