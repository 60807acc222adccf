"""Sentences that several documents share in a row.

Runs of consecutive sentences (two at least, and so many that they have 20
words together) are hashed: the shortest from each sentence on, and the
shortest up to each sentence.  Any longer run is covered by those inside it.
Runs are joined over all documents; sentences inside a run that also occurs
earlier (smaller doc_id, or earlier in the same document) are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlytics.llm.frames import stored, texts

MIN_SENTENCES = 2
MIN_WORDS = 20
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?\n]+|$)")


def runs_of(text: str, min_sentences: int = MIN_SENTENCES, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(hash, start, end) of the shortest sufficient runs from each sentence on and up to each sentence.

    Sentences end at ., !, ? or a line break; case and white space don't count.
    """
    spans, words, sizes = [], [], []
    for m in SENTENCE.finditer(text):
        own = m[0].lower().split()
        if own:
            spans.append(m.span())
            words.append(" ".join(own))
            sizes.append(len(own))
    before = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))
    at = np.arange(len(sizes))
    last = np.maximum(np.searchsorted(before, before[:-1] + min_words), at + min_sentences)
    first = np.minimum(np.searchsorted(before, before[1:] - min_words, "right") - 1, at + 1 - min_sentences)
    runs = {(i, j) for i, j in enumerate(last.tolist()) if j <= len(sizes)} | {(i, j) for j, i in enumerate(first.tolist(), 1) if i >= 0}
    return [
        (xxhash.xxh3_64_intdigest("\n".join(words[i:j]).encode("utf-8", "surrogatepass")) - (1 << 63), spans[i][0], spans[j - 1][1])
        for i, j in sorted(runs)
    ]


def repeated_sentences(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, first_doc_id): the maximal stretches to remove, in characters, end exclusive.

    ``first_doc_id`` is the smallest document that has one of the stretch's
    runs first.  Null and empty texts have no runs; of repeated rows with one
    doc_id all but none are the same place, so they remove nothing from each
    other; rows without a doc_id are left alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *r) for i, t in zip(batch.column(0).to_pylist(), batch.column(1)) for r in runs_of(t.as_py() or "")]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "h", "start", "end"])

    known = texts(docs).where("doc_id IS NOT NULL")
    runs = stored(known.mapInArrow(run, "doc_id bigint, h bigint, start bigint, end bigint"))
    place = F.struct("doc_id", "start")
    # Stored, so that the join is free to split the rows of a very common run.
    firsts = stored(
        runs.groupBy("h").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").select("h", "first")
    )
    again = runs.join(firsts, "h").where(F.struct("doc_id", "start") != F.col("first"))
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = again.select("doc_id", "start", "end", F.col("first.doc_id").alias("f"), reach.alias("reach"))
    opens = F.when(F.col("reach") >= F.col("start"), 0).otherwise(1)
    return (
        marked.withColumn("n", F.sum(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "n")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("f").alias("first_doc_id"))
        .drop("n")
    )


def without_repeated_sentences(docs: DataFrame) -> DataFrame:
    """The documents that lose sentences: doc_id, n_removed (characters), removed (stretches) and the text that is left."""
    removed = repeated_sentences(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "first_doc_id"))).alias("removed"))
    joined = texts(docs).join(removed, "doc_id")
    kept_from = F.concat(F.array(F.lit(0).cast("bigint")), F.col("removed.end"))
    kept_to = F.concat(F.col("removed.start"), F.array(F.length("text").cast("bigint")))
    left = F.zip_with(kept_from, kept_to, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return joined.select(
        "doc_id",
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r.end - r.start).alias("n_removed"),
        "removed",
        F.array_join(F.transform(left, lambda s: F.col("text").substr((s.a + 1).cast("int"), (s.b - s.a).cast("int"))), "").alias("text"),
    )
