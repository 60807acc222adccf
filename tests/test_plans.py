"""Physical-plan checks: native expressions only, filters pushed to the scan, partitioned windows."""

from __future__ import annotations

import pytest

from fundlytics.plans import advanced, cleaning, performance, reports

from tests.conftest import data_dir

PLANS = {
    "clean_nav_history": cleaning.clean_nav_history,
    "clean_investor_transactions": cleaning.clean_investor_transactions,
    "fund_metrics_report": performance.fund_metrics_report,
    "rolling_sharpe": performance.rolling_sharpe,
    "var_cvar_report": performance.var_cvar_report,
    "investor_cohorts": advanced.investor_cohorts,
    "sip_continuity": advanced.sip_continuity,
    "transactions_by_state": reports.transactions_by_state,
}


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANS))
def test_no_python_evaluation(spark, name):
    plan = _physical(PLANS[name](spark, data_dir("odd")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fund_filter_reaches_the_nav_scan(spark):
    plan = _physical(reports.monthly_avg_nav(spark, data_dir("odd"), 100000))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "nav_history" in line]
    assert scan and all("EqualTo(amfi_code,100000)" in line for line in scan)


def test_nav_windows_are_partitioned_by_fund(spark):
    plan = _physical(cleaning.clean_nav_history(spark, data_dir("odd")))
    windows = [line for line in plan.splitlines() if line.strip().startswith(("Window", "+- Window", ":- Window"))]
    assert windows and all("amfi_code" in line for line in windows)
    assert "SinglePartition" not in plan
