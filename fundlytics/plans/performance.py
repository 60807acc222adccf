"""Performance queries: fund metrics, the scorecard and the tables behind its charts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fundlytics.functions.lineage import cut_lineage
from fundlytics.operators import backtest, index_exposure, model_portfolios
from fundlytics.operators import metrics as M
from fundlytics.operators import portfolio as P
from fundlytics.plans.context import FundData

log = logging.getLogger("fundlytics")


def fund_benchmark_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fund's benchmark label and the index series used for its alpha and beta."""
    return M.fund_benchmark_map(FundData(spark, data_dir).fund_master)


def benchmark_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily percent return of each index on the shared calendar, gaps padded."""
    return FundData(spark, data_dir).benchmark_returns


def fund_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fund CAGR, volatility, Sharpe, Sortino, alpha, beta, drawdown, VaR and CVaR."""
    return FundData(spark, data_dir).fund_metrics


def fund_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite 0-100 fund score, highest first."""
    return FundData(spark, data_dir).fund_scorecard


def var_cvar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical 95% daily VaR and CVaR per fund with an annualised VaR."""
    return M.var_cvar_report(FundData(spark, data_dir).nav_history)


def rolling_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 90-row annualised Sharpe ratio for every fund."""
    return M.rolling_sharpe(FundData(spark, data_dir).nav_history)


def top_computed_sharpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen funds with the highest computed Sharpe ratio."""
    return M.top_computed_sharpe(FundData(spark, data_dir).fund_metrics)


def alpha_beta_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed beta and alpha per fund with its category, for a risk map."""
    return M.alpha_beta_points(FundData(spark, data_dir).fund_metrics)


def worst_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten funds with the deepest computed maximum drawdown."""
    return M.worst_drawdowns(FundData(spark, data_dir).fund_metrics)


def riskiest_by_var(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten funds with the most negative computed daily VaR, with CVaR."""
    return M.riskiest_by_var(FundData(spark, data_dir).fund_metrics)


def cagr_box_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics (quartiles, whiskers, outliers) of computed CAGR per category."""
    return M.cagr_box_by_category(FundData(spark, data_dir).fund_metrics)


def growth_of_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of 100 for the five top-scored funds and the NIFTY100 index, each rebased at its first row."""
    d = FundData(spark, data_dir)
    return M.growth_of_100(d.fund_scorecard, d.nav_history, d.benchmark_indices)


def reconcile_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed metrics beside the supplied ones for every fund present in both."""
    d = FundData(spark, data_dir)
    return M.reconcile_metrics(d.fund_metrics, d.scheme_performance)


def performance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary: fund count, mean metrics and the best-scored fund."""
    return M.performance_summary(FundData(spark, data_dir).scored_metrics)


def category_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean computed return and risk metrics per category and sub-category."""
    return M.category_risk_return(FundData(spark, data_dir).fund_metrics)


def fund_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scored fund: score, tail risk and sector concentration."""
    d = FundData(spark, data_dir)
    return M.fund_risk_profile(d.fund_scorecard, M.var_cvar_report(d.nav_history), P.sector_hhi(d.portfolio_holdings))


def benchmark_tracking_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualised tracking error of each fund against its benchmark index."""
    d = FundData(spark, data_dir)
    return M.benchmark_tracking_error(d.fund_master, d.nav_history, d.benchmark_returns)


def trailing_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-, three- and five-year returns of every fund to its latest NAV, beside its index's."""
    d = FundData(spark, data_dir)
    return M.trailing_returns(d.nav_history, d.fund_master, d.benchmark_indices)


def rolling_index_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each fund follows large-cap, mid-cap, small-cap and gilt indices, over time."""
    d = FundData(spark, data_dir)
    return index_exposure.rolling_index_exposure(d.nav_history, d.benchmark_returns)


def min_variance_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of each category's funds that fluctuated least over the last full year."""
    d = FundData(spark, data_dir)
    return model_portfolios.min_variance_portfolios(d.fund_master, d.nav_history)


def scorecard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each past year end's fund scores beside the next year's returns; logs the mean return per fifth."""
    d = FundData(spark, data_dir)
    found = cut_lineage(backtest.scorecard_backtest(d.fund_master, d.raw("nav_history"), d.raw("benchmark_indices")))
    for r in backtest.returns_by_quintile(found).orderBy("score_year", "score_quintile").collect():
        log.info("%s, fifth %s: %s funds, mean next-year return %s %%", r.score_year, r.score_quintile, r.funds, r.mean_return_pct)
    return found
