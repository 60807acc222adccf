"""Quality rules as a ledger of failure bits.

Each rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule; a policy is a named set of rules, applied later
as a bit mask, so a new policy or an ablation never reads the texts again.

Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlytics.llm.frames import WORD_BREAKS, shifted, words_of

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Rule name -> the measurements for which a document fails it.  The position
# in this table is the rule's bit, so rules are only ever appended.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > word_chars",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE_POLICY = Policy("base", ("too_few_words", "repeated_phrases"))
STRICT_POLICY = Policy("strict-1", tuple(RULES))


def _chars_in(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def evaluate(docs: DataFrame, text_col: str = "text", ledger_col: str = "ledger") -> DataFrame:
    """Add one struct column with every measurement and ``failed``, the bits of the failed rules.

    All input columns and rows stay.  A null text has no words and counts as
    empty.  ``n_repeat_words`` counts the words inside three-word windows that
    occur at least twice in the text, the first occurrence included; windows
    are compared by 64-bit hashes.  An existing column named ``ledger_col``
    is replaced.
    """
    kept = [c for c in docs.columns if c.lower() != ledger_col.lower()]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    # The input row travels as one struct, so working columns cannot clash with it.
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), text.alias("t"))
    frame = frame.withColumns(
        {
            "words": words_of(F.col("t")),
            "lines": F.filter(F.split("t", "\n"), lambda line: F.btrim(line, F.lit(WORD_BREAKS)) != ""),
        }
    )
    # Word hashes, then hashes of three neighbours each.
    frame = frame.withColumn("h", F.transform("words", lambda w: F.xxhash64(w))).drop("words")
    n = F.size("h")
    pairs = F.zip_with(shifted(F.col("h"), 0, n - 2), shifted(F.col("h"), 1, n - 2), lambda a, b: F.xxhash64(a, b))
    frame = frame.withColumn("w3", F.zip_with(pairs, shifted(F.col("h"), 2, n - 2), lambda ab, c: F.xxhash64(ab, c)))
    frame = frame.withColumns({"n": n, "distinct3": F.size(F.array_distinct("w3"))})
    # Only texts with a repeated window pay for sorting (hash, position).
    placed = F.when(
        F.col("distinct3") < F.size("w3"),
        F.sort_array(F.transform("w3", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    frame = frame.withColumn("s", placed)
    m = F.size("s")
    equal_next = F.zip_with(
        shifted(F.col("s"), 0, m - 1),
        shifted(F.col("s"), 1, m - 1),
        lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)),
    )
    frame = frame.withColumn(
        "at", F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal_next))))
    )
    k = F.size("at")
    gaps = F.zip_with(shifted(F.col("at"), 0, k - 1), shifted(F.col("at"), 1, k - 1), lambda a, b: F.least(b - a, F.lit(3)))
    covered = F.aggregate(gaps, F.lit(3), lambda total, gap: total + gap)
    measures = F.struct(
        F.col("n").cast("bigint").alias("n_words"),
        F.length(F.translate("t", WORD_BREAKS, "")).cast("bigint").alias("word_chars"),
        _chars_in(F.col("t"), SYMBOLS).cast("bigint").alias("n_symbols"),
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.when(F.col("s").isNull(), F.lit(0)).otherwise(covered).cast("bigint").alias("n_repeat_words"),
        _chars_in(F.col("t"), CAPITALS).cast("bigint").alias("n_capitals"),
    )
    # Spark moves a later filter on the ledger below plain projections and so
    # computes each step once per use; it does not move it below a generator.
    flat = frame.select("row", F.inline_outer(F.array(measures)))
    bits = F.lit(0).cast("bigint")
    for bit, rule in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0))
    ledger = F.struct(*[F.col(c) for c in flat.columns[1:]], bits.alias("failed")).alias(ledger_col)
    return flat.select("row", ledger).select("row.*", ledger_col)


def passes(failed: Column, policy: Policy) -> Column:
    """True for a document that fails none of the policy's rules."""
    return failed.bitwiseAND(F.lit(policy.mask).cast("bigint")) == 0


def ablation(ledger: DataFrame, policy: Policy, failed: str = "ledger.failed") -> DataFrame:
    """What each rule of a policy does, from the failure bits alone.

    One row per rule: how many documents fail it, and how many only this rule
    rejects (they would be kept without it).  One pass with partial sums.
    """
    bits = F.col(failed).bitwiseAND(F.lit(policy.mask).cast("bigint"))
    order = list(RULES)
    per_rule = [
        F.struct(
            F.lit(r).alias("rule"),
            F.coalesce(F.sum(F.when(bits.bitwiseAND(F.lit(1 << order.index(r)).cast("bigint")) != 0, 1)), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(bits == (1 << order.index(r)), 1)), F.lit(0)).alias("n_only_this"),
        )
        for r in policy.rules
    ]
    return ledger.agg(F.array(*per_rule).alias("r")).select(F.lit(policy.version).alias("policy"), F.inline("r"))


def quality_verdicts(docs: DataFrame, policy: Policy = STRICT_POLICY) -> DataFrame:
    """Per document the measurements, ``base_failed`` and the policy's verdict ``kept``."""
    ledger = evaluate(docs.select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        *[F.col(f"ledger.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~passes(F.col("ledger.failed"), BASE_POLICY)).alias("base_failed"),
        (passes(F.col("ledger.failed"), BASE_POLICY) & passes(F.col("ledger.failed"), policy)).alias("kept"),
        F.col("ledger.failed").alias("failed_rules"),
    )
