"""Incremental NAV cleaning from a stream of raw NAV files.

Raw rows arrive in micro-batches, in any order and any lateness.  Two tables
are kept, both partitioned by a fund bucket (``pmod(amfi_code, buckets)``):

* ``state``   - the first copy (lowest line_no) of every (fund, date) seen so
  far, good or bad NAV alike, so a bad first copy keeps removing its day
  however late a better copy arrives;
* ``cleaned`` - the cleaned NAV table, recomputed by the batch cleaner for
  every bucket the micro-batch touched.

Each micro-batch replaces only the buckets it touches, and readers see a bucket
once it is complete (see ``parts``).  The merge keeps the minimum line_no, so
repeating a batch after a failure leaves both tables unchanged; the stream's
checkpoint records which files were consumed, so a restart resumes without
loss or duplication.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlytics.functions import nan_to_null
from fundlytics.operators import cleaning as C
from fundlytics.schemas import clean_schema, raw_schema
from fundlytics.streaming.parts import PART, read_parts, replace_parts, restaged

CLEAN_COLUMNS = ["amfi_code", "date", "nav", "daily_return_pct"]


def _bucket(buckets: int):
    return F.pmod(F.col("amfi_code"), F.lit(buckets)).cast("string")


def merge_nav_batch(
    spark: SparkSession, batch: DataFrame, master: DataFrame, state_path: str, cleaned_path: str, buckets: int
) -> None:
    """Fold one micro-batch of raw NAV rows into the state and cleaned tables."""
    known = C.filter_known_keys(batch.where(F.col("date").isNotNull()), master)
    rows = known.select("amfi_code", "date", nan_to_null("nav").alias("nav"), "line_no", _bucket(buckets).alias(PART))
    touched = rows.select(PART).distinct()
    old = read_parts(spark, state_path, rows.drop(PART).schema).join(touched, PART, "left_semi")
    merged = C.dedup_keep_first(rows.unionByName(old), ["amfi_code", "date"], "line_no")
    state = restaged(merged, os.path.join(os.path.dirname(state_path), "staging"))
    parts = state.select(PART).distinct()
    replace_parts(state, parts, state_path)
    good = state.where(F.col("nav") > 0).select("amfi_code", "date", "nav")
    filled = C.fill_business_days(good, "amfi_code", "date", "nav")
    cleaned = C.daily_returns(filled, "amfi_code", "date", "nav").select(*CLEAN_COLUMNS, _bucket(buckets).alias(PART))
    replace_parts(cleaned, parts, cleaned_path)


def start_nav_ingest(
    spark: SparkSession,
    source_dir: str,
    master: DataFrame,
    work_dir: str,
    *,
    buckets: int = 16,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the NAV ingest stream over Parquet files landing in ``source_dir``.

    ``work_dir`` holds the stream checkpoint and the state and cleaned tables.
    ``available_now`` processes what has landed and stops; otherwise the
    stream keeps running.
    """
    state_path = os.path.join(work_dir, "state")
    cleaned_path = os.path.join(work_dir, "cleaned")
    reader = spark.readStream.schema(raw_schema("nav_history"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(
        lambda batch, _id: merge_nav_batch(spark, batch, master, state_path, cleaned_path, buckets)
    ).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_cleaned_nav(spark: SparkSession, work_dir: str) -> DataFrame:
    """The cleaned NAV table kept current by the stream."""
    return read_parts(spark, os.path.join(work_dir, "cleaned"), clean_schema("nav_history")).select(*CLEAN_COLUMNS)
