"""The corpus operators applied to whole tables: each query takes (spark, folder of the tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlytics.llm.filter_audit import audit_filters
from fundlytics.llm.frames import document_bucket
from fundlytics.llm.hash_forest import nearest_vectors
from fundlytics.llm.language_profiles import identify_languages, learn_profiles
from fundlytics.llm.pairwise_quality import learn_ranking, score_quality
from fundlytics.llm.quality_ledger import quality_verdicts
from fundlytics.llm.secret_scan import secret_spans
from fundlytics.llm.sentence_spans import without_repeated_sentences
from fundlytics.llm.simhash_dedup import near_duplicates
from fundlytics.llm.suffix_dedup import without_repeated_bytes
from fundlytics.llm.template_leaks import template_leaks
from fundlytics.llm.token_counts import token_counts
from fundlytics.llm.tokenizing import tokenizer_path
from fundlytics.llm.vector_packing import pack_documents
from fundlytics.llm.word_runs import collapse_word_runs

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality_verdicts(table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_duplicates(table(spark, data_dir, "documents")).select("doc_id", "fingerprint", "component_id")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return template_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).drop("text_hash")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, also under nested encodings."""
    return secret_spans(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_path(PACKING_TOKENIZER))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents")
    held_out = document_bucket(F.col("doc_id"), 3) == 1
    found = identify_languages(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_document_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that lose sentences shared with earlier ones, and what is left of them."""
    return without_repeated_sentences(table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = document_bucket(F.col("doc_id"), 4) == 2
    scored = score_quality(docs, learn_ranking(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_document_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that start earlier."""
    return without_repeated_bytes(table(spark, data_dir, "documents"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of word runs per document, the one with most repeats, and digests of all runs and of the collapsed text.

    A document without runs has nulls for that one.
    """
    # Exponents are compared as fractions, by cross-multiplication.
    more = lambda x, best: x.length * best.period > best.length * x.period
    top = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, x: F.when(more(x, best), x).otherwise(best))
    line = lambda r: F.concat_ws(",", r.start, r.length, r.period)
    listed = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_word_runs(docs).withColumn("top", top).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def neighbours_of_every_fiftieth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of each vector whose id is divisible by 50."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language, in every order."""
    return audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
