"""Reports on small made-up rows with their expected result: ties, nulls, repeats and limits."""

from __future__ import annotations

import datetime as dt

from fundlytics.operators import reports
from fundlytics.plans import advanced

from tests.conftest import data_dir
from tests.helpers import assert_same_rows

D = dt.date


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_largest_funds_put_nulls_last_and_break_ties_by_code(spark):
    perf = spark.createDataFrame(
        [(3, "c", "H", 5.0), (1, "a", "H", 5.0), (2, "b", None, None), (4, "d", "G", 9.0)],
        "amfi_code bigint, scheme_name string, fund_house string, aum_crore double",
    )
    assert [r[0] for r in rows_of(reports.top_funds_by_aum(perf, 3))] == [4, 1, 3]
    assert [r[0] for r in rows_of(reports.top_funds_by_aum(perf))] == [4, 1, 3, 2]


def test_monthly_average_rounds_halves_up_and_reads_one_fund(spark):
    nav = spark.createDataFrame(
        [(1, D(2024, 1, 1), 1.0), (1, D(2024, 1, 2), 1.25), (1, D(2024, 2, 1), None), (2, D(2024, 1, 1), 50.0)],
        "amfi_code bigint, date date, nav double",
    )
    assert rows_of(reports.monthly_avg_nav(nav, 1)) == [("2024-01", 1.13), ("2024-02", None)]


def test_recent_growth_skips_months_without_a_figure(spark):
    sip = spark.createDataFrame(
        [("2024-01", 10.0, 1.0), ("2024-02", 11.0, None), ("2024-03", 12.0, 3.0), ("2023-12", 9.0, 0.0)],
        "month string, sip_inflow_crore double, yoy_growth_pct double",
    )
    assert rows_of(reports.recent_sip_growth(sip, 2)) == [("2024-03", 12.0, 3.0), ("2024-01", 10.0, 1.0)]


def test_transaction_reports_keep_null_groups(spark):
    tx = spark.createDataFrame(
        [("X", "SIP", "26-35", 1e7), ("X", "SIP", "26-35", 2e7), (None, "Lumpsum", None, 3e7), ("Y", "SIP", None, 5e6)],
        "state string, transaction_type string, age_group string, amount_inr double",
    )
    assert rows_of(reports.transactions_by_state(tx)) == [(None, 3.0, 1), ("X", 3.0, 2), ("Y", 0.5, 1)]
    assert_same_rows(reports.transaction_type_split(tx).collect(), [("SIP", 3, 3.5), ("Lumpsum", 1, 3.0)])
    assert rows_of(reports.avg_sip_by_age_group(tx)) == [("26-35", 1.5e7, 2), (None, 5e6, 1)]


def test_low_expense_excludes_the_limit_and_nulls(spark):
    master = spark.createDataFrame(
        [(2, "b", "H", 0.5), (1, "a", "H", 0.5), (3, "c", "H", 1.0), (4, "d", "H", None)],
        "amfi_code bigint, scheme_name string, fund_house string, expense_ratio_pct double",
    )
    assert [r[0] for r in rows_of(reports.low_expense_funds(master))] == [1, 2]


def test_best_sharpe_ties_go_to_the_smaller_code_then_the_higher_return(spark):
    perf = spark.createDataFrame(
        [(2, 1.5, 9.0), (1, 1.5, None), (1, 1.5, 7.0), (3, None, 1.0), (4, 0.1, 1.0)],
        "amfi_code bigint, sharpe_ratio double, return_3yr_pct double",
    ).selectExpr("amfi_code", "'s' AS scheme_name", "'h' AS fund_house", "sharpe_ratio", "return_3yr_pct")
    got = [(r[0], r[4]) for r in rows_of(reports.top_funds_by_sharpe(perf, 4))]
    assert got == [(1, 7.0), (1, None), (2, 9.0), (4, 1.0)]


def test_largest_houses_come_from_the_latest_date_only(spark):
    aum = spark.createDataFrame(
        [(D(2024, 3, 31), "Old", 99.0), (D(2024, 6, 30), "B", 2.0), (D(2024, 6, 30), "A", 2.0), (D(2024, 6, 30), "C", None), (None, "N", 100.0)],
        "date date, fund_house string, aum_lakh_crore double",
    )
    assert [r[0] for r in rows_of(reports.top_fund_houses_latest_aum(aum))] == ["A", "B", "C"]


def test_sector_exposure_counts_each_fund_once(spark):
    holdings = spark.createDataFrame(
        [(1, "IT", 10.0), (1, "IT", 5.0), (2, "IT", 1.0), (2, None, 16.0), (3, "Auto", None)],
        "amfi_code bigint, sector string, weight_pct double",
    )
    assert rows_of(reports.sector_exposure(holdings)) == [(None, 16.0, 1), ("IT", 16.0, 2), ("Auto", None, 1)]


def test_cohorts_read_the_transactions_once(spark):
    df = advanced.investor_cohorts(spark, data_dir("odd"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("Initial Plan")[0]
    assert sum("FileScan parquet" in line and "transaction_date" in line for line in final.splitlines()) == 1
