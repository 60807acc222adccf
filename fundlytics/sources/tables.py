"""Readers for the raw feeds stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlytics.schemas import TABLE_NAMES, raw_schema


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the raw table's columns in schema order with their fixed types.

    A feed without one of the columns is refused: reading it as NULL would
    silently remove rows in cleaning.
    """
    cols = []
    missing = [c for c in raw_schema(name).names if c not in df.columns]
    if missing:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")
    for field in raw_schema(name).fields:
        c = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its fixed schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def read_all_raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, data_dir, name) for name in TABLE_NAMES}
