"""Cutting long lineages at a reliable, shared materialisation point."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame


def shared_scratch(df: DataFrame) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    spark = df.sparkSession
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def cut_lineage(df: DataFrame, fallback_path: str | None = None) -> DataFrame:
    """Materialise ``df`` once and return a frame that reads the stored result.

    The frame is written as a Parquet table in a new folder under the
    session's checkpoint folder (shared by all executors), or to
    ``fallback_path`` (a folder the caller owns) when the session has none,
    and read back.  A written table costs one job, where a reliable RDD
    checkpoint would compute its input twice.  With neither folder, ``df``
    is returned unchanged and Spark recomputes it where it is used.
    """
    base = shared_scratch(df)
    path = os.path.join(base, "fundlytics-tables", uuid.uuid4().hex) if base else fallback_path
    if not path:
        return df
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
