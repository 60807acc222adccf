"""Token counts of texts of any length.

A huge text is encoded in overlapping chunks.  The tokenizer first splits a
text into pre-tokens, always going on from where the last one ended, and looks
only ahead.  So where two chunks end a pre-token at the same character, they
agree on everything after it, and their tokens can be spliced there.  Near the
end of a chunk its pre-tokens may still change; those ends don't count.  If an
overlap holds no common end, it is widened.

Other texts are cut at single spaces between words, where a pre-token always
begins, and each such part is encoded once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundlytics.llm.frames import texts
from fundlytics.llm.tokenizing import definition_of, tokenizer_of

CHUNK = 50_000
OVERLAP = 200
LIMIT = 512
REMEMBERED_PARTS = 400_000
TEXTS_AT_ONCE = 256
_SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


@dataclass
class Chunk:
    """An encoded part of a text: where pre-tokens end in the text, and the tokens up to each end."""

    start: int
    stop: int
    ends: np.ndarray
    upto: np.ndarray
    total: int
    skip: int = 0  # tokens that an earlier chunk has counted

    def tokens_to(self, end: int) -> int:
        return int(self.upto[np.searchsorted(self.ends, end)])


def _encode(tokenizer: Tokenizer, text: str, spans: list[tuple[int, int]]) -> list[Chunk]:
    chunks = []
    for (start, stop), e in zip(spans, tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)):
        words, offsets = np.array([-1 if w is None else w for w in e.word_ids]), np.array(e.offsets).reshape(-1, 2)
        last = np.flatnonzero(np.append(words[1:] != words[:-1], True)) if len(words) else np.empty(0, int)
        ends = offsets[last, 1] + start
        # A pre-token of white space ends where its trimmed offsets don't show.
        solid = np.array([not text[at - 1].isspace() for at in ends.tolist()], bool) & (offsets[last, 1] > offsets[last, 0])
        ends, upto = ends[solid], last[solid] + 1
        chunks.append(Chunk(start, stop, ends, upto, len(e)))
    return chunks


def count_huge(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Number of tokens of a text, encoded in chunks."""
    # A special token that a chunk's end cuts looks like ordinary text.
    margin = max([1, *(len(t.content) for t in tokenizer.get_added_tokens_decoder().values())])
    spans = [(max(0, at - overlap), min(len(text), at + chunk)) for at in range(0, len(text), chunk)]
    total, (current, *others) = 0, _encode(tokenizer, text, spans) or [Chunk(0, 0, np.empty(0), np.empty(0), 0)]
    counted = 0
    for following in others:
        width = overlap
        while True:
            sure = current.ends[:-1] if len(current.ends) else current.ends
            sure = sure[(sure <= current.stop - margin) & (sure >= counted)]
            common = np.intersect1d(sure, following.ends)
            if len(common):
                counted = int(common[-1])
                total += current.tokens_to(counted) - current.skip
                following.skip = following.tokens_to(counted)
                current = following
                break
            width *= 2
            start = current.stop - width
            if start <= current.start:  # one pre-token fills the chunk: encode both as one
                (current,) = _encode(tokenizer, text, [(current.start, following.stop)])
                current.skip = current.tokens_to(counted) if counted else 0
                break
            (following,) = _encode(tokenizer, text, [(start, following.stop)])
    return total + current.total - current.skip


def _parts(words: list[str]) -> list[str]:
    """The words with the space before each but the first."""
    return [words[0], *(" " + w for w in words[1:])]


class PartCounts(dict):
    """Tokens of text parts.  A part that touches more white space than its own space has none: it can't stand alone."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def learn(self, parts: list[str]) -> None:
        new = list(set(parts).difference(self))
        alone = [p for p in new if (w := p[p.startswith(" ") :]) and not w[0].isspace() and not w[-1].isspace()]
        self.update(dict.fromkeys(new))
        self.update(zip(alone, map(len, self.tokenizer.encode_batch_fast(alone, add_special_tokens=False))))

    def count(self, texts_: list[str]) -> list[int]:
        """Tokens of each text."""
        if len(self) > REMEMBERED_PARTS:
            self.clear()
        split = [_parts(t.split(" ")) for t in texts_]
        self.learn([p for parts in split for p in parts])
        found = []
        for text, parts in zip(texts_, split):
            counts = list(map(self.__getitem__, parts))
            if None in counts:  # cut at the spaces that stand alone only
                parts = _parts(_SINGLE_SPACE.split(text))
                counts = map(len, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False))
            found.append(sum(counts))
        return found


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) per row; a null text counts as empty.

    ``tokenizer_file`` defines a byte-level BPE tokenizer with its usual split
    pattern.  Special tokens are only counted where a text holds their strings.
    """
    definition = docs.sparkSession.sparkContext.broadcast(definition_of(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition.value)
        known = PartCounts(tokenizer)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                values = [t or "" for t in batch.column(1).to_pylist()]
                short = iter(known.count([t for t in values if len(t) <= CHUNK]))
                counts = [next(short) if len(t) <= CHUNK else count_huge(tokenizer, t) for t in values]
                sizes = [len(t.encode("utf-8")) for t in values]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
                )

    counted = texts(docs).mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
