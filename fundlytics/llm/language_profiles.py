"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter trigram is
bound into one vector: its letters' vectors, rotated by their place, are
multiplied.  A text is the bundle (sum) of its trigrams' vectors, a language
the bundle of its texts.  A text's language is the profile with the largest
cosine.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlytics.llm.frames import texts

DIMENSIONS = 1024
SEED = 17
# Labelled texts of each language, about, that profiles are learned from.
TEXTS_PER_LANGUAGE = 2000
# Trigram vectors that a Python worker keeps.
KNOWN_TRIGRAMS = 50_000
UNDETERMINED = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@cache
def _letter_vector(letter: int) -> np.ndarray:
    """The vector of a code point; 0 stands for the edge of a word."""
    return np.random.default_rng([SEED, letter]).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(trigrams, counts) of a text: three neighbouring letters in lower case, or two or one at a word's edge."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    points = np.concatenate(([0], np.where(_is_letter()[points], points, 0), [0]))
    points = points[np.append(True, (points[1:] != 0) | (points[:-1] != 0))]
    if len(points) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = (points[:-2] << 42) | (points[1:-1] << 21) | points[2:]
    return np.unique(codes[points[1:-1] != 0], return_counts=True)


class Bundler:
    """Turns texts into vectors and remembers the trigram vectors it has bound."""

    def __init__(self) -> None:
        self.rows: dict[int, int] = {}
        self.vectors = np.empty((0, DIMENSIONS), np.int8)

    def _bound(self, code: int) -> np.ndarray:
        a, b, c = code >> 42, (code >> 21) & 0x1FFFFF, code & 0x1FFFFF
        return np.roll(_letter_vector(a), 2) * np.roll(_letter_vector(b), 1) * _letter_vector(c)

    def vector(self, text: str) -> np.ndarray | None:
        """The text's bundle at length one, or None if it has no letter."""
        codes, counts = trigrams(text)
        if not len(codes):
            return None
        total = np.zeros(DIMENSIONS, np.float32)
        for at in range(0, len(codes), 8192):
            part = codes[at : at + 8192].tolist()
            if len(self.rows) + len(part) > KNOWN_TRIGRAMS:
                self.rows, self.vectors = {}, self.vectors[:0]
            new = [c for c in part if c not in self.rows]
            if new:
                first = len(self.rows)
                self.rows.update(zip(new, range(first, first + len(new))))
                if first + len(new) > len(self.vectors):
                    grown = np.empty((max(2048, 2 * (first + len(new))), DIMENSIONS), np.int8)
                    grown[:first] = self.vectors[:first]
                    self.vectors = grown
                self.vectors[first : first + len(new)] = [self._bound(c) for c in new]
            chosen = self.vectors[[self.rows[c] for c in part]].astype(np.float32)
            total += counts[at : at + 8192].astype(np.float32) @ chosen
        size = float(np.linalg.norm(total))
        return total / size if size else total


def learn_profiles(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """(languages, profiles at length one) from doc_id, text and lang.

    About ``texts_per_language`` texts of each language are used, all of them
    if it has fewer; a hash of the doc_id chooses.  Each task sends one partial
    bundle per language.  The driver holds a profile for each language anyway,
    so it also takes their sizes and hands them to every task: only the texts
    chosen are moved.
    """
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counted = known.groupBy("lang").agg(F.count("*").alias("n"))
    sizes = F.broadcast(labelled.sparkSession.createDataFrame(counted.collect(), counted.schema))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)).cast("double") * F.col("n") < float(texts_per_language << 40)
    chosen = (
        known.join(sizes, "lang")
        .where(drawn)
        .select("lang", "text")
        .repartition(labelled.sparkSession.sparkContext.defaultParallelism)
    )

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundler, sums = Bundler(), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                vector = bundler.vector(text.as_py())
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(float)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["lang", "v"]
        )

    profiles: dict[str, np.ndarray] = {}
    for row in chosen.mapInArrow(bundle, "lang string, v array<double>").collect():
        profiles[row.lang] = profiles.get(row.lang, 0) + np.array(row.v)
    names = sorted(profiles)
    matrix = np.array([profiles[n] / np.linalg.norm(profiles[n]) for n in names]).reshape(-1, DIMENSIONS)
    return names, matrix.astype(np.float32)


def identify_languages(docs: DataFrame, profiles: tuple[list[str], np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) per row: the closest profile and its cosine, 0 at least.

    Null texts, texts without a letter, and all texts if there are no profiles
    get ``und`` and 0.  Equal cosines go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (names, matrix), bundler = shared.value, Bundler()
        for batch in batches:
            found, scores = [], []
            for text in batch.column(1):
                vector = bundler.vector(text.as_py() or "") if names else None
                if vector is None:
                    found.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                cosines = matrix @ vector
                best = int(cosines.argmax())
                found.append(names[best])
                scores.append(float(min(1.0, max(0.0, cosines[best]))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    return texts(docs).mapInArrow(run, "doc_id bigint, lang_pred string, score double")
