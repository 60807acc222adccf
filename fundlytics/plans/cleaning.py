"""Cleaning queries: each reads a folder of raw feeds and returns one cleaned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlytics.operators import cleaning as C
from fundlytics.plans.context import FundData


def clean_fund_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fund code, names trimmed, launch dates parsed."""
    return FundData(spark, data_dir).fund_master


def clean_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known funds, first copy per day, positive NAV, weekday fill, daily return."""
    return FundData(spark, data_dir).nav_history


def clean_aum_by_fund_house(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund-house AUM with trimmed names, first row per (date, house)."""
    return FundData(spark, data_dir).aum_by_fund_house


def clean_monthly_sip_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry SIP statistics, passed through with fixed types."""
    return FundData(spark, data_dir).monthly_sip_inflows


def clean_category_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category inflows with trimmed category labels."""
    return FundData(spark, data_dir).category_inflows


def clean_industry_folio_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry folio counts, passed through with fixed types."""
    return FundData(spark, data_dir).industry_folio_count


def clean_scheme_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied scheme metrics for known funds, text metrics parsed to numbers."""
    return FundData(spark, data_dir).scheme_performance


def clean_investor_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with normalised types, positive amounts, known funds, no exact repeats."""
    return FundData(spark, data_dir).investor_transactions


def clean_portfolio_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings of known funds with trimmed upper-case symbols and positive weights."""
    return FundData(spark, data_dir).portfolio_holdings


def clean_benchmark_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index closes, first row per (index, date), positive closes."""
    return FundData(spark, data_dir).benchmark_indices


def expense_ratio_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Performance rows whose expense ratio lies outside 0.1-2.5 percent."""
    return C.expense_out_of_range(FundData(spark, data_dir).scheme_performance)
