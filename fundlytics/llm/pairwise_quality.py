"""A quality score learned from preferences between documents.

The Bradley-Terry model says how likely one document is preferred to another:
the logistic function of the difference of their scores.  Scores are linear in
a few measurements of the text.  Pairs of one good and one poor document teach
the weights, and every labelled document is in some of them; a quantile of the
scores, the share of poor documents, becomes the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlytics.functions.lineage import cut_lineage
from fundlytics.functions.quantiles import exact_quantiles
from fundlytics.llm.frames import texts

# Documents of the rarer kind in a group, within which all good documents are paired with all poor ones.
RARER_PER_GROUP = 32
# Documents of the more frequent kind that are paired at once.
ROWS = 4096
STEPS = 25
# The score that the threshold quantile is mapped to.
ACCEPTED = 0.7
FEATURES = ("symbols", "marks", "capitals", "digits", "pipes", "repeats", "variety", "word_length", "length")


def measure(text: bytes) -> list[float]:
    """The features of a whole text, all of them 0 for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, count = len(words), np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower = count[65:91].sum(), count[97:123].sum()
    same = sum(a == b for a, b in zip(words, words[1:]))
    return [
        min(3.0, count[[35, 36, 37, 38, 42, 60, 62]].sum() / n),
        min(3.0, count[[33, 63]].sum() / n),
        upper / max(1, upper + lower),
        min(3.0, count[48:58].sum() / n),
        min(1.0, count[124] / n),
        same / n,
        # Distinct words against what a text of this length would show if it used them by a square-root law.
        min(3.0, len(set(words)) / (2 * n**0.75)),
        min(20.0, (len(text) - count[[9, 10, 11, 12, 13, 32]].sum()) / n) / 10,
        min(1.0, n / 50),
    ]


def features(docs: DataFrame) -> DataFrame:
    """(doc_id, x) per row, x the list of FEATURES; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(v.as_py() or b"") for v in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "x"])

    return texts(docs).mapInArrow(run, "doc_id bigint, x array<double>")


@dataclass(frozen=True)
class Ranking:
    """Weights of the features, and the score at which documents are accepted."""

    weights: tuple[float, ...]
    threshold: float


def slope_and_curve(good: np.ndarray, poor: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Of the log-likelihood of all pairs: the gradient, the negative Hessian row by row, and the number of pairs."""
    total = np.zeros(len(weights) + len(weights) ** 2 + 1)
    for i in range(0, len(good), ROWS):
        for j in range(0, len(poor), RARER_PER_GROUP):
            gap = (good[i : i + ROWS, None] - poor[None, j : j + RARER_PER_GROUP]).reshape(-1, len(weights))
            p = 1 / (1 + np.exp(-np.clip(gap @ weights, -30, 30)))
            total += np.concatenate([(1 - p) @ gap, ((gap * (p * (1 - p))[:, None]).T @ gap).ravel(), [len(gap)]])
    return total


def fit(groups: DataFrame, penalty: float = 1e-3) -> np.ndarray:
    """Weights of the features by Newton's method on the logistic loss of the pairs within each group.

    ``groups`` has rows (group, x, y).  Each step is a pass over all of them,
    which sends a few sums per partition to the driver.
    """
    size = len(FEATURES)
    dealt = cut_lineage(groups.groupBy("group").agg(*[F.flatten(F.collect_list(F.when(F.col("y") == y, F.col("x")))).alias(name) for name, y in (("good", 1), ("poor", 0))]))
    weights = np.zeros(size)
    for _ in range(STEPS):

        def run(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            total = np.zeros(size + size**2 + 1)
            for batch in batches:
                for sides in zip(batch["good"], batch["poor"]):
                    good, poor = (s.values.to_numpy().reshape(-1, size) for s in sides)
                    total += slope_and_curve(good, poor, weights)
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

        sums = np.sum([r.sums for r in dealt.select("good", "poor").mapInArrow(run, "sums array<double>").collect()], axis=0)
        slope, curve, pairs = sums[:size], sums[size:-1].reshape(size, size), sums[-1]
        step = np.linalg.solve(curve / pairs + penalty * np.eye(size), slope / pairs - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _value(weights: np.ndarray | tuple[float, ...]) -> Column:
    return sum((F.col("x")[i] * F.lit(float(w)) for i, w in enumerate(weights)), F.lit(0.0))


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn from doc_id, text and all labels (doc_id, quality 0 or 1).

    Documents are dealt into groups by a hash of their id, so that each group
    has some of both kinds.  Without documents of both kinds all weights are 0.
    """
    known = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("quality").alias("y"))
    # The features of all documents take far less room in a shuffle than the texts of the labelled ones.
    rows = cut_lineage(features(docs).join(known, "doc_id"))
    good, poor = rows.agg(F.count_if(F.col("y") == 1), F.count_if(F.col("y") == 0)).first()
    if not good or not poor:
        return Ranking((0.0,) * len(FEATURES), 0.0)
    groups = -(-min(good, poor) // RARER_PER_GROUP)
    weights = fit(rows.select(F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group"), "x", "y"))
    scores = rows.select(F.lit(0).alias("all"), _value(weights).alias("score"))
    threshold = exact_quantiles(scores, ["all"], "score", [poor / (good + poor)]).first().q0
    return Ranking(tuple(weights), threshold)


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """(doc_id, score, predicted) per row; predicted is 1 for a score of ACCEPTED or more."""
    value = _value(ranking.weights) - F.lit(ranking.threshold)
    shift = float(np.log(ACCEPTED / (1 - ACCEPTED)))
    scored = features(docs).select("doc_id", (1 / (1 + F.exp(-(value + F.lit(shift))))).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
