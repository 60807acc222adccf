"""Quarantine and data-quality queries over a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlytics.operators import cleaning as C
from fundlytics.operators import fund_names
from fundlytics.operators import quality as Q
from fundlytics.plans.context import FundData

RAW_CHECKED = ("nav_history", "scheme_performance", "investor_transactions", "portfolio_holdings")
RAW_KEYED = ("fund_master", "nav_history", "benchmark_indices", "aum_by_fund_house")


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction rows the cleaner removes, each with its reason."""
    d = FundData(spark, data_dir)
    return Q.rejected_transactions(d.raw("investor_transactions"), d.fund_master)


def rejected_nav_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw NAV rows that do not survive cleaning, each with its reason."""
    d = FundData(spark, data_dir)
    return Q.rejected_nav_rows(d.raw("nav_history"), d.fund_master)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan codes, filled NAV weekdays and values outside documented sets."""
    d = FundData(spark, data_dir)
    raw = {t: d.raw(t) for t in RAW_CHECKED}
    cleaned = {t: d.cleaned(t) for t in ("fund_master", "nav_history", "investor_transactions")}
    surviving = C.surviving_nav_rows(raw["nav_history"], d.fund_master)
    return Q.data_quality_report(raw, cleaned, surviving)


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values repeated in the raw feeds that are deduplicated by first row."""
    d = FundData(spark, data_dir)
    return Q.duplicate_key_report({t: d.raw(t) for t in RAW_KEYED})


def unknown_fund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master funds that performance rows with an unknown code probably belong to."""
    d = FundData(spark, data_dir)
    return fund_names.unknown_fund_matches(d.raw("scheme_performance"), d.fund_master)
