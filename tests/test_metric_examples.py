"""Scorecard, chart tables and recommendations on small made-up rows with their expected result."""

from __future__ import annotations

import datetime as dt

from fundlytics.operators import cleaning, metrics
from fundlytics.schemas import RAW_DDL

from tests.helpers import assert_same_rows

D = dt.date
METRICS_DDL = (
    "amfi_code bigint, scheme_name string, fund_house string, category string, sub_category string, cagr_pct double, sharpe_ratio double, "
    "alpha double, beta double, max_drawdown_pct double, expense_ratio_pct double"
)


def metric_rows(spark):
    return spark.createDataFrame(
        [
            (1, "one", "H", "Equity", "Large", 10.0, 1.0, 1.0, 1.0, -10.0, 1.0),
            (2, "two", "H", "Equity", "Large", 20.0, 2.0, 2.0, 1.0, -5.0, 0.5),
            (3, "three", "H", "Debt", None, 10.0, 1.0, 1.0, 1.0, -10.0, 1.0),
            (4, "four", "H", None, None, 30.0, None, None, None, -1.0, None),
        ],
        METRICS_DDL,
    )


def test_scorecard_averages_tied_ranks_and_puts_unscored_funds_last(spark):
    got = [(r.amfi_code, r.fund_score) for r in metrics.fund_scorecard(metric_rows(spark)).collect()]
    # Fund 2: 30 * 3/4 + 25 + 20 + 15 + 10 * 3/4; funds 1 and 3 share rank 1.5 of 3 or 4.
    assert got == [(2, 90.0), (1, 45.0), (3, 45.0), (4, None)]


def test_box_statistics_keep_outliers_outside_the_whiskers(spark):
    rows = [("A", v) for v in (1.0, 2.0, 3.0, 4.0, 100.0)] + [("B", 5.0), ("B", None), (None, 1.0)]
    got = metrics.cagr_box_by_category(spark.createDataFrame(rows, "category string, cagr_pct double"))
    assert_same_rows(got.collect(), [("A", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1), ("B", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0)])


def test_growth_starts_each_line_at_its_own_first_row(spark):
    card = spark.createDataFrame([(1, "x" * 40, 50.0), (2, "two", 50.0), (3, "three", None)], "amfi_code bigint, scheme_name string, fund_score double")
    nav = spark.createDataFrame(
        [(1, D(2024, 1, 1), 50.0), (1, D(2024, 1, 2), 75.0), (2, D(2024, 1, 1), 1.0)], "amfi_code bigint, date date, nav double"
    )
    bench = spark.createDataFrame(
        [("NIFTY100", D(2024, 1, 3), 200.0), ("NIFTY100", D(2024, 1, 4), 100.0), ("NIFTY50", D(2024, 1, 3), 1.0)],
        "index_name string, date date, close_value double",
    )
    label = "NIFTY 100 (Benchmark)"
    assert_same_rows(
        metrics.growth_of_100(card, nav, bench, n=1).collect(),
        [("x" * 35, 1, D(2024, 1, 1), 100.0), ("x" * 35, 1, D(2024, 1, 2), 150.0), (label, None, D(2024, 1, 3), 100.0), (label, None, D(2024, 1, 4), 50.0)],
    )


def test_reconciliation_gives_one_row_for_each_supplied_row(spark):
    perf = spark.createDataFrame(
        [(1, 0.9, 1.1, 0.5, -9.0, 11.0), (1, None, None, None, None, None), (9, 1.0, 1.0, 1.0, 1.0, 1.0)],
        "amfi_code bigint, sharpe_ratio double, beta double, alpha double, max_drawdown_pct double, return_3yr_pct double",
    )
    got = metrics.reconcile_metrics(metric_rows(spark), perf).select("amfi_code", "sharpe_computed", "sharpe_given")
    assert_same_rows(got.collect(), [(1, 1.0, 0.9), (1, 1.0, None)])


def test_unknown_and_missing_benchmarks_use_the_default(spark):
    master = spark.createDataFrame(
        [(1, "NIFTY 50 TRI"), (2, "nifty 50 tri"), (3, None)], "amfi_code bigint, benchmark string"
    )
    got = {r.amfi_code: r.benchmark_used for r in metrics.fund_benchmark_map(master).collect()}
    assert got == {1: "NIFTY50", 2: "NIFTY100", 3: "NIFTY100"}


def test_benchmark_rows_keep_the_first_of_each_day(spark):
    names = spark.createDataFrame([], RAW_DDL["benchmark_indices"]).columns
    rows = [
        {"line_no": 2, "index_name": "NIFTY50", "date": D(2024, 1, 1), "close_value": 2.0},
        {"line_no": 1, "index_name": "NIFTY50", "date": D(2024, 1, 1), "close_value": 1.0},
        {"line_no": 3, "index_name": "NIFTY100", "date": D(2024, 1, 1), "close_value": 3.0},
    ]
    raw = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], RAW_DDL["benchmark_indices"])
    got = {(r.index_name, r.close_value) for r in cleaning.clean_benchmark_indices(raw).collect()}
    assert got == {("NIFTY50", 1.0), ("NIFTY100", 3.0)}
