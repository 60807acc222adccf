"""Where jobs write, and how tables are written and read back."""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from fundlytics.config import OUTPUT_DIR_CONF

log = logging.getLogger("fundlytics")


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs.

    ``spark.fundlytics.outputDir`` when set, else a ``fundlytics`` folder under
    the cluster's ``spark.checkpoint.dir``.  A machine-local default is never
    invented: without either setting the job stops with an explanation.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if shared:
        return os.path.join(shared, "fundlytics")
    raise RuntimeError(
        f"no output folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder all executors share"
    )


def write_table(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet.

    Sorting within partitions by the table's key lets Parquet min/max
    statistics skip row groups when later queries filter on that key.
    """
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_all(writes: dict[str, tuple[DataFrame, list[str] | None]], out_dir: str, parallel: int = 4) -> None:
    """Write independent tables under ``out_dir`` as concurrent Spark jobs.

    Each table is its own job; submitting them from a few driver threads lets
    the scheduler run small jobs side by side instead of leaving cores idle
    between them.  Any failure is raised after all writes finish.
    """
    def one(item):
        name, (df, sort_by) = item
        write_table(df, os.path.join(out_dir, name), sort_by)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for future in [pool.submit(one, item) for item in writes.items()]:
            future.result()


def write_outputs(
    spark: SparkSession, outputs: dict[str, DataFrame], out_dir: str, label: str, parallel: int = 4
) -> DataFrame:
    """Write each named output under ``out_dir`` and return (label, rows) per output.

    The row counts are read back from the written tables, so they describe
    what is on storage.
    """
    write_all({name: (df, None) for name, df in outputs.items()}, out_dir, parallel)
    return count_rows({name: read_table(spark, os.path.join(out_dir, name), df.schema) for name, df in outputs.items()}, label)


def count_rows(tables: dict[str, DataFrame], label: str) -> DataFrame:
    """(label, rows) per named table."""
    counts = [
        df.groupBy().count().select(F.lit(name).alias(label), F.col("count").alias("rows")) for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
