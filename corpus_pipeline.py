"""From raw documents to packed training sequences, one stage after the other.

Each stage reads all that the one before it kept.  All but the last return
documents with the columns they came with.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlytics.llm.quality_ledger import STRICT_POLICY, evaluate, passes
from fundlytics.llm.queries import PACKING_TOKENIZER, table
from fundlytics.llm.secret_scan import mask_secrets
from fundlytics.llm.simhash_dedup import one_of_each_group
from fundlytics.llm.template_leaks import without_leaks
from fundlytics.llm.tokenizing import tokenizer_path
from fundlytics.llm.vector_packing import pack_documents


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return evaluate(docs, ledger_col="_ledger").where(passes(F.col("_ledger.failed"), STRICT_POLICY)).drop("_ledger")


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id.

    Different texts under one doc_id are different documents.
    """
    return one_of_each_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return without_leaks(docs, table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts and bring the text lengths, where there are any, up to date."""
    clean = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = os.path.join(base, "corpus-pipeline", uuid.uuid4().hex)
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        result.write.parquet(os.path.join(folder, name))
        docs = spark.read.schema(result.schema).parquet(os.path.join(folder, name))
    return docs
