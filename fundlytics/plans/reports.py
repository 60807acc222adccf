"""Business report queries over a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlytics.operators import reports as R
from fundlytics.plans.context import FundData


def top_funds_by_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five funds with the largest supplied AUM (ties by fund code)."""
    return R.top_funds_by_aum(FundData(spark, data_dir).scheme_performance)


def monthly_avg_nav(spark: SparkSession, data_dir: str, amfi_code: int = 100000) -> DataFrame:
    """Average NAV per calendar month for one fund (2 dp, halves away from zero)."""
    return R.monthly_avg_nav(FundData(spark, data_dir).nav_history, amfi_code)


def recent_sip_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest twelve months of industry SIP inflow that carry a year-on-year growth figure."""
    return R.recent_sip_growth(FundData(spark, data_dir).monthly_sip_inflows)


def transactions_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total transaction value in crore (2 dp) and transaction count per investor state as stored."""
    return R.transactions_by_state(FundData(spark, data_dir).investor_transactions)


def low_expense_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Funds whose master expense ratio is strictly below one percent, cheapest first."""
    return R.low_expense_funds(FundData(spark, data_dir).fund_master)


def top_funds_by_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five funds with the highest supplied Sharpe ratio, with their three-year return."""
    return R.top_funds_by_sharpe(FundData(spark, data_dir).scheme_performance)


def transaction_type_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total value in crore (2 dp) per cleaned transaction type."""
    return R.transaction_type_split(FundData(spark, data_dir).investor_transactions)


def avg_sip_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average SIP amount (0 dp) and SIP count per investor age group, largest average first."""
    return R.avg_sip_by_age_group(FundData(spark, data_dir).investor_transactions)


def top_fund_houses_latest_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three fund houses with the largest AUM on the latest reported date."""
    return R.top_fund_houses_latest_aum(FundData(spark, data_dir).aum_by_fund_house)


def sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total holding weight (2 dp) and number of holding funds per sector, largest first."""
    return R.sector_exposure(FundData(spark, data_dir).portfolio_holdings)


def fund_house_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund house's share of industry AUM per reported date, with its change."""
    return R.fund_house_market_share(FundData(spark, data_dir).aum_by_fund_house)
