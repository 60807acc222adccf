"""Incremental jobs end equal to the batch cleaners, across restarts and replays."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from fundlytics.operators import cleaning as C
from fundlytics.schemas import RAW_DDL
from fundlytics.sources.tables import read_raw
from fundlytics.streaming import nav, upsert

from tests.conftest import data_dir
from tests.helpers import assert_same_rows


def _master(spark):
    rows = [
        (code, " House ", f"Fund {code}", "Equity", "Large Cap", "Direct", "2020-01-01", "NIFTY 50 TRI", 1.0, 1.0,
         500.0, 1000.0, "Manager", "High", "E1", i + 1)
        for i, code in enumerate((1, 2))
    ]
    return C.clean_fund_master(spark.createDataFrame(rows, RAW_DDL["fund_master"]))


def _nav_feed(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        (1, d, 10.0, 1),
        (1, d + dt.timedelta(days=1), -1.0, 2),  # bad first copy of Jan 2
        (2, d + dt.timedelta(days=5), 20.0, 3),  # a fund starting on a Saturday
        (1, d + dt.timedelta(days=3), 11.0, 4),
        (1, d + dt.timedelta(days=1), 10.5, 5),  # later copy of Jan 2 never wins
        (2, d + dt.timedelta(days=8), 21.0, 6),
        (1, d + dt.timedelta(days=2), float("nan"), 7),
        (9, d, 5.0, 8),  # unknown fund
        (1, None, 5.0, 9),
        (1, d + dt.timedelta(days=9), 12.0, 10),
        (1, d + dt.timedelta(days=4), 11.5, 11),  # arrives late for an earlier date
        (2, d + dt.timedelta(days=9), 22.0, 12),
    ]
    return spark.createDataFrame(rows, RAW_DDL["nav_history"])


def _land(df, path, lo, hi):
    df.where((F.col("line_no") >= lo) & (F.col("line_no") < hi)).coalesce(1).write.mode("append").parquet(path)


def test_nav_stream_equals_batch_cleaner_across_restart(spark, scratch):
    feed, master = _nav_feed(spark), _master(spark)
    landing = os.path.join(scratch, "landing")
    _land(feed, landing, 1, 5)
    _land(feed, landing, 5, 8)
    nav.start_nav_ingest(spark, landing, master, scratch, buckets=2, max_files_per_trigger=1).awaitTermination()
    _land(feed, landing, 8, 13)
    nav.start_nav_ingest(spark, landing, master, scratch, buckets=2, max_files_per_trigger=1).awaitTermination()
    expected = C.clean_nav_history(feed, master).collect()
    assert_same_rows(nav.read_cleaned_nav(spark, scratch).collect(), expected)


def test_nav_batch_merge_is_idempotent(spark, scratch):
    feed, master = _nav_feed(spark), _master(spark)
    state, cleaned = os.path.join(scratch, "state"), os.path.join(scratch, "cleaned")
    for _ in range(2):
        nav.merge_nav_batch(spark, feed, master, state, cleaned, 4)
    assert_same_rows(nav.read_cleaned_nav(spark, scratch).collect(), C.clean_nav_history(feed, master).collect())


def test_nav_day_goes_when_its_first_copy_arrives_late_and_bad(spark, scratch):
    master = _master(spark)
    code = master.first().amfi_code
    state, cleaned = os.path.join(scratch, "state"), os.path.join(scratch, "cleaned")
    day = dt.date(2024, 3, 5)
    for line_no, value in ((50, 12.5), (10, 0.0)):
        batch = spark.createDataFrame([(code, day, value, line_no)], "amfi_code bigint, date date, nav double, line_no bigint")
        nav.merge_nav_batch(spark, batch, master, state, cleaned, 4)
        assert nav.read_cleaned_nav(spark, scratch).count() == (value > 0)


def _odd_transactions(spark):
    return read_raw(spark, data_dir("odd"), "investor_transactions"), C.clean_fund_master(
        read_raw(spark, data_dir("odd"), "fund_master")
    )


def _land_by_month(raw, landing, months):
    month = F.date_format("transaction_date", "yyyy-MM")
    for lo, hi in months:
        part = raw.where((month >= lo) & (month < hi))
        if hi == "9999":
            part = raw.where((month >= lo) | F.col("transaction_date").isNull())
        part.coalesce(1).write.mode("append").parquet(landing)


def test_fund_master_merge_in_line_order_equals_batch_cleaner(spark, scratch):
    raw = read_raw(spark, data_dir("odd"), "fund_master")
    dim = os.path.join(scratch, "dim")
    lo, hi = raw.agg(F.min("line_no"), F.max("line_no")).first()
    step = (hi - lo) // 3 + 1
    for start in range(lo, hi + 1, step):
        batch = raw.where((F.col("line_no") >= start) & (F.col("line_no") < start + step))
        upsert.merge_fund_master_batch(spark, batch, dim)
        upsert.merge_fund_master_batch(spark, batch, dim)
    got = upsert.read_fund_dimension(spark, dim).collect()
    assert_same_rows(got, C.clean_fund_master(raw).collect())
