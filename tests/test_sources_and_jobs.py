"""CSV ingest round trip, warehouse load, and the multi-output jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fundlytics.plans import jobs
from fundlytics.plans.context import FundData
from fundlytics.schemas import TABLE_NAMES

from tests.conftest import data_dir

# Made-up rows for the test: fields with commas, quotes, tabs, edge spaces,
# empty fields and values that do not parse.
CSV_TEXT = (
    "date,fund_house,aum_lakh_crore,aum_crore,num_schemes\n"
    '2024-03-31,"  Padded House\t",1.5,150000.0,12\n'
    '2024-03-31,"Comma, Quote ""Co""",2.25,,7\n'
    "2024-13-01,Plain,abc,1e3,\n"
    ",Plain,0.5,50000.0,x\n"
)


def test_etl_warehouse_and_advanced_jobs(spark, scratch):
    src = data_dir("odd")
    cleaned_dir, wh, adv = (os.path.join(scratch, x) for x in ("cleaned", "warehouse", "advanced"))
    counts = {r.table_name: r.rows for r in jobs.run_etl(spark, src, cleaned_dir).collect()}
    data = FundData(spark, src)
    assert counts == {t: data.cleaned(t).count() for t in TABLE_NAMES}
    loaded = {r.table_name: r.rows for r in jobs.run_warehouse_load(spark, cleaned_dir, wh).collect()}
    assert loaded["fact_nav"] == counts["nav_history"] and len(loaded) == 10
    assert "nav_date" in spark.read.parquet(os.path.join(wh, "fact_nav")).columns
    again = {r.table_name: r.rows for r in jobs.run_warehouse_load(spark, cleaned_dir, wh).collect()}
    assert again == loaded
    outputs = {r.output_name: r.rows for r in jobs.run_advanced(spark, wh, adv).collect()}
    assert outputs["sip_at_risk_rate"] == 1 and outputs["recommend_funds"] <= 9
    assert outputs["sector_hhi"] == data.portfolio_holdings.where("sector IS NOT NULL").select("amfi_code").distinct().count()


def test_advanced_job_fails_clearly_without_a_warehouse(spark, scratch):
    out = os.path.join(scratch, "advanced")
    with pytest.raises(FileNotFoundError, match="missing tables"):
        jobs.run_advanced(spark, os.path.join(scratch, "nowhere"), out)
    assert not os.path.exists(out)


def test_performance_job_with_no_qualifying_fund_writes_empty_outputs(spark, scratch):
    data = FundData(spark, data_dir("odd"))
    data.__dict__["nav_history"] = data.nav_history.where(F.lit(False))
    outputs = {r.output_name: r.rows for r in jobs.run_performance(spark, data, scratch).collect()}
    assert outputs["fund_metrics_report"] == 0 and outputs["fund_scorecard"] == 0
    assert outputs["performance_summary"] == 1
