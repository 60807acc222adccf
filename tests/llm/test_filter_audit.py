"""Filter audits against counting document by document; all texts are made up for the tests."""

from __future__ import annotations

import collections
import itertools
import random
import re

from fundlytics.llm.filter_audit import audit, audit_filters, neighbour_swaps


def test_neighbour_swaps_reach_every_order():
    for n in range(6):
        order = list(range(n))
        seen = {tuple(order)}
        for at in neighbour_swaps(n):
            order[at], order[at + 1] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert len(seen) == len(list(itertools.permutations(range(n))))


def by_hand(masks: list[tuple[int, int, int]], filters: str) -> set[tuple]:
    """The audit of (mask, good, toxic) documents, one document and one order at a time."""
    fails = {f: [m for m in masks if m[0] >> filters.index(f) & 1] for f in filters}
    rows, shapley = [], collections.Counter()
    for order in itertools.permutations(filters):
        left = masks
        for step, f in enumerate(order, 1):
            out = [m for m in left if m in fails[f]]
            left = [m for m in left if m not in fails[f]]
            shapley[f] += len(out)
            alone = sum(m[0] == 1 << filters.index(f) for m in masks)
            rows.append(("".join(order), step, len(left), len(out), len(fails[f]) - len(out), alone, sum(m[1] for m in out), sum(m[2] for m in out)))
    return {(*r, shapley[r[0][r[1] - 1]]) for r in rows}


def test_audit_of_masks_equals_counting():
    draw = random.Random(2)
    for filters, size in (("A", 3), ("AB", 0), ("ABC", 40), ("ABCDE", 60)):
        masks = [(draw.randrange(1 << len(filters)), draw.randint(0, 1), draw.randint(0, 1)) for _ in range(size)]
        counts = {m: tuple(sum(x[i] if i else 1 for x in masks if x[0] == m) for i in range(3)) for m in {x[0] for x in masks}}
        got = audit(counts, filters)
        assert len(got) == len(set(got)) and set(got) == by_hand(masks, filters)


def test_audit_of_documents(spark):
    draw = random.Random(3)
    plain = " ".join(f"w{i}" for i in range(210))
    kinds = [plain, plain + " $", plain.upper(), "a b " * 150, "short", "SHORT #", "", None, " \n", "é" * 3]
    docs = [(i, draw.choice(kinds), draw.choice(["xx", "yy", None]), "clash") for i in range(80)]
    docs += [(79, docs[79][1], docs[79][2], "clash"), (None, "short", "xx", "clash"), (None, "alone", "xx", "clash")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 80, 2)] + [(None, 1, 1)]
    marks = {i: (int(q == 1), int(t == 1)) for i, q, t in labels if i is not None}
    first = {}
    for i, text, *_ in docs:
        first[text or ""] = min(first.get(text or "", 99), 99 if i is None else i)
    parts = collections.defaultdict(list)
    for i, text, lang, _ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = (
            len(words) < 200,
            100 * len(set(words)) < 50 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            bool(re.search("[#$%&*|]", text)),
            first[text] < (99 if i is None else i),
        )
        parts[lang or ""].append((sum(f << bit for bit, f in enumerate(failed)), *marks.get(i, (0, 0))))
    frame = spark.createDataFrame(docs, "doc_id long, text string, lang string, failed string").repartition(3)
    label_frame = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = collections.defaultdict(set)
    for r in audit_filters(frame, label_frame).collect():
        got[r.part].add(tuple(r)[1:])
    assert got == {part: by_hand(masks, "ABCDE") for part, masks in parts.items()}
    assert audit_filters(frame.where("false"), label_frame).count() == 0
    alone = audit_filters(frame, label_frame.where("false")).agg({"good_lost": "sum"}).first()[0]
    assert alone == 0
