"""What each quality filter removes, in every order in which filters can be applied.

A document's failed filters are the bits of a mask.  Per part of the corpus,
documents are counted by mask, and the counts become a decision diagram: each
level asks whether one filter is passed, and each node holds the documents
that reach it.  Following "passed" from the top gives, step by step, what the
filters keep and remove in that order.  All orders follow from each other by
swapping two neighbouring filters, which rebuilds two levels of the diagram
and leaves those below as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlytics.llm.frames import words_of

MIN_WORDS = 200
MIN_DISTINCT_PCT = 50
MAX_CAPITALS_PCT = 3
SYMBOLS = "[#$%&*|]"
# One letter per filter: too short, too repetitive, too many capitals, symbols, copy of an earlier text.
FILTERS = "ABCDE"
STEPS = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


class Node(NamedTuple):
    """Documents that reach a node (all, good, toxic), and what follows if its filter is passed or failed."""

    reach: tuple[int, int, int]
    passed: Node | None = None
    failed: Node | None = None


def _joined(passed: Node | None, failed: Node | None) -> Node | None:
    if passed is None and failed is None:
        return None
    both = [n.reach for n in (passed, failed) if n is not None]
    return Node(tuple(map(sum, zip(*both))), passed, failed)


def diagram(counts: dict[int, tuple[int, int, int]], levels: int, mask: int = 0, level: int = 0) -> Node | None:
    """The diagram of documents counted by mask, the filter of bit 0 on top."""
    if level == levels:
        return Node(counts[mask]) if mask in counts else None
    return _joined(diagram(counts, levels, mask, level + 1), diagram(counts, levels, mask | 1 << level, level + 1))


def swapped(node: Node | None, level: int) -> Node | None:
    """The diagram with the filters of ``level`` and of the one below in exchanged places."""
    if node is None:
        return None
    if level:
        return Node(node.reach, swapped(node.passed, level - 1), swapped(node.failed, level - 1))
    below = [(n.passed, n.failed) if n else (None, None) for n in (node.passed, node.failed)]
    return Node(node.reach, *(_joined(*pair) for pair in zip(*below)))


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one, so that all orders of ``n`` things appear once each."""
    if n < 2:
        return
    inner, down = neighbour_swaps(n - 1), True
    while True:
        yield from range(n - 2, -1, -1) if down else range(n - 1)
        swap = next(inner, None)
        if swap is None:
            return
        yield swap + 1 if down else swap
        down = not down


def audit(counts: dict[int, tuple[int, int, int]], filters: str = FILTERS) -> list[tuple]:
    """(order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley) of all orders and steps."""
    n, order = len(filters), list(filters)
    top, steps = diagram(counts, n), []
    swaps = neighbour_swaps(n)
    while True:
        node = top
        for step, name in enumerate(order, 1):
            kept, lost = (m.reach if m else (0, 0, 0) for m in ((node.passed, node.failed) if node else (None, None)))
            steps.append(("".join(order), step, name, kept[0], *lost))
            node = node.passed if node else None
        at = next(swaps, None)
        if at is None:
            break
        top = swapped(top, at)
        order[at], order[at + 1] = order[at + 1], order[at]
    fails = {name: removed for _, step, name, _, removed, *_ in steps if step == 1}
    alone = {name: removed for _, step, name, _, removed, *_ in steps if step == n}
    shapley = dict.fromkeys(filters, 0)
    for _, _, name, _, removed, *_ in steps:
        shapley[name] += removed
    return [
        (order, step, kept, removed, fails[name] - removed, alone[name], good, toxic, shapley[name])
        for order, step, name, kept, removed, good, toxic in steps
    ]


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents of each part by the filters that they fail.

    Of equal texts, the one with the smallest doc_id is no copy.  Copies are
    counted before their groups are brought together, so a text that fills a
    third of the corpus is a few rows by then.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"),
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    n_words, n_distinct = F.size(words_of(text)), F.size(F.array_distinct(words_of(text)))
    fails = (
        n_words < MIN_WORDS,
        100 * n_distinct < MIN_DISTINCT_PCT * n_words,
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITALS_PCT * F.length(text),
        text.rlike(SYMBOLS),
    )
    measured = docs.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("same"),
        sum((F.when(f, 1 << bit).otherwise(0) for bit, f in enumerate(fails)), F.lit(0)).alias("failed"),
    )
    kind = ["same", "part", "failed", "good", "toxic"]
    labelled = measured.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    # A row without a doc_id comes after all others.
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "n")
    groups = (
        labelled.groupBy("doc_id", *kind).agg(F.count("*").alias("n"))
        .groupBy(*kind).agg(F.min(place).alias("first"), F.sum("n").alias("n"))
        .withColumn("earliest", F.min("first").over(Window.partitionBy("same")))
    )
    is_first = (F.col("first.last") == F.col("earliest.last")) & F.col("first.doc_id").eqNullSafe(F.col("earliest.doc_id"))
    firsts = F.when(is_first, F.col("first.n")).otherwise(0)
    split = F.array(
        F.struct(F.col("failed"), firsts.alias("n")),
        F.struct((F.col("failed") + (1 << len(fails))).alias("failed"), (F.col("n") - firsts).alias("n")),
    )
    total = lambda weight: F.sum(F.col("x.n") * F.col(weight)).alias(weight)
    return (
        groups.select("part", "good", "toxic", F.explode(split).alias("x"))
        .groupBy("part", "x.failed")
        .agg(F.sum("x.n").alias("n"), total("good"), total("toxic"))
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (language), order of the five filters and step.

    Columns: part (empty for a null lang), filter_order, step (from 1), kept
    after the step, removed by it, redundant (fail the step's filter but are
    removed earlier), unique_fails (fail only that filter), good_lost and
    toxic_lost (removed here, by label), shapley (removed by the filter,
    summed over all orders).  Null texts count as empty; repeated rows count
    each, and are no copies of each other; documents without a label are
    neither good nor toxic; an empty table gives no rows.
    """

    def orders(rows: pd.DataFrame) -> pd.DataFrame:
        counts = {r.failed: (r.n, r.good, r.toxic) for r in rows.itertuples() if r.n}
        return pd.DataFrame([(rows["part"].iloc[0], *r) for r in audit(counts)], columns=[c.split()[0] for c in STEPS.split(", ")])

    return failure_masks(docs, labels).groupBy("part").applyInPandas(orders, STEPS)
