"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six characters that separate words: space and tab to carriage return.
WORD_BREAKS = " \t\n\x0b\x0c\r"


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names, so no other column can clash."""
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The result survives the loss of any executor and is computed once, however
    often it is used.
    """
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    path = os.path.join(base, "corpus-tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than the six word breaks."""
    return F.array_remove(F.split(text, f"[{WORD_BREAKS}]+"), "")


def shifted(array: Column, by: int, length: Column) -> Column:
    """``length`` elements of ``array`` from position ``by`` (0-based); none if ``length`` is negative."""
    return F.slice(array, F.lit(by + 1), F.greatest(length, F.lit(0)))


def document_bucket(doc_id: Column, buckets: int) -> Column:
    """A fixed pseudo-random bucket of a document: CRC-32 of its id as text, modulo ``buckets``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % buckets
