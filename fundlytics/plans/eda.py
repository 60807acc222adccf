"""Exploratory and profiling queries over a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlytics.operators import portfolio as P
from fundlytics.operators import profiling as E
from fundlytics.plans.context import FundData

PROFILED_MASTER_COLUMNS = ["fund_house", "category", "sub_category", "risk_category"]


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of each cleaned table."""
    return E.table_shapes(FundData(spark, data_dir).all_cleaned())


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (NULL or NaN) per column of each cleaned table, where any exist."""
    return E.null_counts(FundData(spark, data_dir).all_cleaned())


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each cleaned table that repeat an earlier identical row."""
    return E.duplicate_counts(FundData(spark, data_dir).all_cleaned())


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max of every numeric column of every cleaned table."""
    return E.numeric_summary(FundData(spark, data_dir).all_cleaned())


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the large NAV and transaction columns with sketch-based quartiles."""
    d = FundData(spark, data_dir)
    tables = {
        "nav_history": d.nav_history.select("nav", "daily_return_pct"),
        "investor_transactions": d.investor_transactions.select("amount_inr", "annual_income_lakh"),
    }
    return E.numeric_summary(tables, exact=False)


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency of every text column of every cleaned table."""
    return E.categorical_summary(FundData(spark, data_dir).all_cleaned())


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each fund house, category, sub-category and risk category in the fund master."""
    return E.value_counts(FundData(spark, data_dir).fund_master, PROFILED_MASTER_COLUMNS)


def expense_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen equal-width bins of the supplied expense ratio."""
    return E.histogram(FundData(spark, data_dir).scheme_performance, "expense_ratio_pct", 15)


def sharpe_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of the supplied Sharpe ratio."""
    return E.histogram(FundData(spark, data_dir).scheme_performance, "sharpe_ratio", 20)


def distribution_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density curves over the expense-ratio and Sharpe histograms, on the count scale."""
    perf = FundData(spark, data_dir).scheme_performance
    return E.density_curve(perf, "expense_ratio_pct", 15).unionByName(E.density_curve(perf, "sharpe_ratio", 20))


def top_five_year_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten funds with the highest supplied five-year return."""
    return E.top_five_year_returns(FundData(spark, data_dir).scheme_performance)


def risk_return_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplied volatility, five-year return, Sharpe and AUM per fund, for a risk-return scatter."""
    return E.risk_return_points(FundData(spark, data_dir).scheme_performance)


def average_nav_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean NAV across funds for each date."""
    return E.average_nav_trend(FundData(spark, data_dir).nav_history)


def monthly_sip_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Industry SIP inflow by month, in time order."""
    return E.monthly_sip_trend(FundData(spark, data_dir).monthly_sip_inflows)


def category_net_inflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total net inflow per fund category over all months, largest first."""
    return E.category_net_inflows(FundData(spark, data_dir).category_inflows)


def transaction_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent share of transactions per type."""
    return E.transaction_type_share(FundData(spark, data_dir).investor_transactions)


def sector_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total holding weight per sector across all funds, largest first."""
    return P.sector_allocation(FundData(spark, data_dir).portfolio_holdings)


def benchmark_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date by index table of closing values for the seven mapped indices."""
    return E.benchmark_pivot(FundData(spark, data_dir).benchmark_indices)


def performance_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every pair of numeric supplied performance columns."""
    return E.correlation_matrix(FundData(spark, data_dir).scheme_performance)


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the fund universe and the supplied metrics."""
    d = FundData(spark, data_dir)
    return E.eda_summary(d.fund_master, d.scheme_performance)
