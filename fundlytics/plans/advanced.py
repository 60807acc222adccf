"""Investor and portfolio queries over a folder of raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlytics.operators import fund_pairs, holding_returns, periods
from fundlytics.operators import investors as I
from fundlytics.operators import portfolio as P
from fundlytics.plans.context import FundData


def investor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIP behaviour per cohort year of an investor's first transaction."""
    return I.investor_cohorts(FundData(spark, data_dir).investor_transactions)


def sip_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investors with six or more SIPs, their gaps and an at-risk flag."""
    return I.sip_continuity(FundData(spark, data_dir).investor_transactions)


def sip_at_risk_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of qualifying SIP investors flagged at risk."""
    return I.sip_at_risk_rate(I.sip_continuity(FundData(spark, data_dir).investor_transactions))


def recommend_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three funds by supplied Sharpe for the Low, Moderate and High appetites."""
    d = FundData(spark, data_dir)
    return P.recommend_funds(d.fund_master, d.scheme_performance)


def sector_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector concentration (HHI) per fund with its band."""
    return P.sector_hhi(FundData(spark, data_dir).portfolio_holdings)


def fund_house_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, amounts and distinct investors per fund house and type."""
    d = FundData(spark, data_dir)
    return I.fund_house_flows(d.investor_transactions, d.fund_master)


def distinct_investors_by_state_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct investors per state."""
    return I.distinct_investors_by_state(FundData(spark, data_dir).investor_transactions)


def fund_flow_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inflows, outflows and net flow per fund with a running net."""
    return I.fund_flow_trend(FundData(spark, data_dir).investor_transactions)


def sip_lapse_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying SIP investors and the share at risk, per cohort year."""
    return I.sip_lapse_by_cohort(FundData(spark, data_dir).investor_transactions)


def sip_investor_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each investor's SIP instalments in a fund are worth, and their money-weighted yearly return."""
    d = FundData(spark, data_dir)
    return holding_returns.sip_investor_returns(d.investor_transactions, d.nav_history)


def capital_gains_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised gain of every redemption, matched first-in first-out to the purchases it sells."""
    d = FundData(spark, data_dir)
    return holding_returns.capital_gains(d.investor_transactions, d.nav_history)


def fund_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of daily returns between every two funds."""
    return fund_pairs.fund_return_correlation(FundData(spark, data_dir).nav_history)


def fund_portfolio_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of their portfolios every two funds have in common."""
    return fund_pairs.fund_portfolio_overlap(FundData(spark, data_dir).portfolio_holdings)


def investor_portfolio_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every investor holds of each fund after all redemptions."""
    d = FundData(spark, data_dir)
    return holding_returns.portfolio_statement(d.investor_transactions, d.nav_history)


def direct_plan_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What holders of Regular plans would save per year in the same scheme's Direct plan."""
    d = FundData(spark, data_dir)
    return holding_returns.direct_plan_savings(holding_returns.portfolio_statement(d.investor_transactions, d.nav_history), d.fund_master)


def investor_sector_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each investor's money per stock sector after every day they trade."""
    d = FundData(spark, data_dir)
    return holding_returns.investor_sector_exposure(d.investor_transactions, d.nav_history, d.portfolio_holdings)


def sip_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each cohort's SIP investors still investing after n months."""
    return I.sip_survival_curve(FundData(spark, data_dir).investor_transactions)


def fund_risk_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, drawdown and value at risk of every fund for any period of whole months."""
    return periods.fund_risk_by_period(FundData(spark, data_dir).nav_history)
