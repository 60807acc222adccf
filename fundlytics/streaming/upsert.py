"""Incremental merge of fund master batches into the fund dimension.

A code already in the dimension keeps its row; only new codes are inserted.
Within a batch the lowest line_no wins, as in the batch cleaner, so merging
batches in ascending line_no order gives the same dimension as cleaning the
whole master at once.  Merging a batch twice inserts nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlytics.operators import cleaning as C
from fundlytics.schemas import clean_schema
from fundlytics.sources.storage import table_exists


def merge_fund_master_batch(spark: SparkSession, batch_raw: DataFrame, dim_path: str) -> None:
    """Insert the batch's new fund codes into the dimension at ``dim_path``."""
    incoming = C.clean_fund_master(batch_raw)
    if table_exists(spark, dim_path):
        present = spark.read.schema(clean_schema("fund_master")).parquet(dim_path).select("amfi_code")
        incoming = incoming.join(present, "amfi_code", "left_anti")
    incoming.write.mode("append").parquet(dim_path)


def read_fund_dimension(spark: SparkSession, dim_path: str) -> DataFrame:
    return spark.read.schema(clean_schema("fund_master")).parquet(dim_path)
