"""Runs of repeated words against a search by hand; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from fundlytics.llm.queries import run_digests
from fundlytics.llm.word_runs import collapse_word_runs, word_runs


def by_hand(words: list, min_words: int) -> list[tuple[int, int, int]]:
    runs = []
    for p in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - p:
            end = at
            while end < len(words) - p and words[end] == words[end + p]:
                end += 1
            size = end - at + p
            shorter = any(words[at : at + size - q] == words[at + q : at + size] for q in range(1, p))
            if size >= max(min_words, 3 * p) and not shorter:
                runs.append((at, size, p))
            at = max(end, at + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def repetitive(draw: random.Random) -> list[str]:
    kinds = draw.choice([1, 2, 3, 6])
    words = [f"w{draw.randrange(kinds)}" for _ in range(draw.randint(0, 40))]
    if words and draw.random() < 0.7:
        words += words[-draw.randint(1, len(words)) :] * draw.randint(1, 8) + ["w0", "w1"][: draw.randint(0, 2)]
    return words


def test_runs_of_many_documents_equal_a_search_by_hand():
    draw = random.Random(1)
    for _ in range(150):
        docs = [repetitive(draw) for _ in range(draw.randint(1, 4))]
        flat = np.array([int(w[1:]) for words in docs for w in words], np.int64)
        if not len(flat):
            continue
        least, begin, expected = draw.choice([3, 6, 24]), 0, []
        for words in docs:
            expected += [(a + begin, n, p) for a, n, p in by_hand(words, least)]
            begin += len(words)
        assert sorted(word_runs(flat, np.array(list(map(len, docs))), least)) == sorted(expected)


def test_long_runs_are_found_whole():
    words = np.concatenate([np.arange(50), np.tile(np.arange(50, 57), 9000), np.zeros(40_000, np.int64)])
    assert sorted(word_runs(words, np.array([len(words)]))) == [(50, 63_000, 7), (63_050, 40_000, 1)]


def test_digests_of_odd_rows(spark):
    draw = random.Random(2)
    docs = [None, "", " \t\n\x0b\x0c\r ", "é " * 30, "a b " * 24, "x y z " * 60 + "x"]
    docs += [draw.choice([" ", "\n", " \t"]).join(repetitive(draw)) for _ in range(60)]
    rows = [(i, t, "clash", 1) for i, t in enumerate(docs)] + [(3, docs[3], "clash", 1), (None, docs[3], "clash", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(3)
    got = run_digests(frame).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", docs[3 if r.doc_id is None else r.doc_id] or "")
        runs = by_hand(words, 24)
        gone = {i for a, n, p in runs for i in range(a + p, a + n)}
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        listed = "".join(f"{a},{n},{p}\n" for a, n, p in runs)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()
    assert collapse_word_runs(frame.where("false")).count() == 0
