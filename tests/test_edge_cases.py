"""Edge cases of the operators on small hand-built inputs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlytics.functions import normalize_transaction_type, parse_decimal_text, parse_iso_date
from fundlytics.operators import cleaning as C
from fundlytics.operators import metrics as M
from fundlytics.operators import profiling as E
from fundlytics.schemas import RAW_DDL

MASTER_DDL = RAW_DDL["fund_master"]
NAV_DDL = RAW_DDL["nav_history"]
TX_DDL = RAW_DDL["investor_transactions"]


def master(spark, codes=(1,), benchmark="NIFTY 50 TRI", risk="High"):
    rows = [
        (c, "House", f"Fund {c}", "Equity", "Large Cap", "Direct", "2020-01-01", benchmark, 1.0, 1.0, 500.0,
         1000.0, "Manager", risk, "E1", i + 1)
        for i, c in enumerate(codes)
    ]
    return C.clean_fund_master(spark.createDataFrame(rows, MASTER_DDL))


def weekdays(start: dt.date, n: int):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += dt.timedelta(days=1)
    return out


def nav_rows(spark, values, code=1, start=dt.date(2024, 1, 1)):
    rows = [(code, d, float(v), i + 1) for i, (d, v) in enumerate(zip(weekdays(start, len(values)), values))]
    return spark.createDataFrame(rows, NAV_DDL)


def cleaned_nav(spark, values, code=1):
    return C.clean_nav_history(nav_rows(spark, values, code), master(spark, (code,)))


def test_fill_carries_friday_over_the_weekend(spark):
    raw = spark.createDataFrame(
        [(1, dt.date(2024, 1, 5), 1.0, 1), (1, dt.date(2024, 1, 6), 2.0, 2), (1, dt.date(2024, 1, 9), 3.0, 3)],
        NAV_DDL,
    )
    rows = C.clean_nav_history(raw, master(spark)).orderBy("date").collect()
    assert [(r.date, r.nav) for r in rows] == [
        (dt.date(2024, 1, 5), 1.0),
        (dt.date(2024, 1, 8), 1.0),
        (dt.date(2024, 1, 9), 3.0),
    ]
    assert rows[0].daily_return_pct is None
    assert rows[1].daily_return_pct == 0.0
    assert rows[2].daily_return_pct == pytest.approx(200.0)


def test_series_starting_on_a_weekend_begins_with_null_nav_and_null_cagr(spark):
    rows = [(1, dt.date(2024, 1, 6), 5.0, 1), (1, dt.date(2024, 1, 9), 5.0, 2)]
    rows += [(1, d, 5.0 + i, 3 + i) for i, d in enumerate(weekdays(dt.date(2024, 1, 10), 40))]
    raw = spark.createDataFrame(rows, NAV_DDL)
    m = master(spark)
    nav = C.clean_nav_history(raw, m)
    monday = nav.where(F.col("date") == dt.date(2024, 1, 8)).first()
    assert monday.nav is None
    report = M.fund_metrics_report(m, nav, M.benchmark_daily_returns(bench(spark, [1.0] * 5)))
    assert report.first().cagr_pct is None


def test_bad_first_copy_removes_the_day(spark):
    raw = spark.createDataFrame(
        [
            (1, dt.date(2024, 1, 1), 5.0, 1),
            (1, dt.date(2024, 1, 2), -1.0, 2),
            (1, dt.date(2024, 1, 3), 7.0, 3),
            (1, dt.date(2024, 1, 2), 10.0, 4),
            # a NaN NAV and an unknown fund are dropped as well
            (1, dt.date(2024, 1, 4), float("nan"), 5),
            (99, dt.date(2024, 1, 4), 3.0, 6),
        ],
        NAV_DDL,
    )
    rows = C.clean_nav_history(raw, master(spark)).orderBy("date").collect()
    # Jan 2 takes Jan 1's NAV; the NaN day is gone, so the calendar ends on Jan 3
    assert [(r.date.day, r.nav) for r in rows] == [(1, 5.0), (2, 5.0), (3, 7.0)]


def test_transaction_types_are_normalised_and_unknown_kinds_kept(spark):
    df = spark.createDataFrame([(" sip ",), ("LUMPSUM",), ("switch",), ("switch in",), ("Sip\t",), (None,)], "t STRING")
    got = [r[0] for r in df.select(normalize_transaction_type("t")).collect()]
    assert got == ["SIP", "Lumpsum", "Switch", "Switch In", "SIP", None]


def test_lenient_parsing_gives_null(spark):
    df = spark.createDataFrame([("abc",), ("NaN",), ("12.5%",), (" 12.5 ",), ("-",), ("1e3",), ("",)], "s STRING")
    assert [r[0] for r in df.select(parse_decimal_text("s")).collect()] == [None, None, None, 12.5, None, 1000.0, None]
    dates = spark.createDataFrame([("2024-13-01",), ("2020-02-30",), ("15/03/2014",), ("2021-01-05",)], "s STRING")
    assert [r[0] for r in dates.select(parse_iso_date("s")).collect()] == [None, None, None, dt.date(2021, 1, 5)]


def test_expense_range_bounds_are_valid(spark):
    df = spark.createDataFrame([(1, "a", 0.09), (2, "b", 0.1), (3, "c", 2.5), (4, "d", 2.51), (5, "e", None)],
                               "amfi_code BIGINT, scheme_name STRING, expense_ratio_pct DOUBLE")
    assert sorted(r.amfi_code for r in C.expense_out_of_range(df).collect()) == [1, 4]


def bench(spark, closes, name="NIFTY50", start=dt.date(2024, 1, 1)):
    rows = [(d, name, float(c)) for d, c in zip(weekdays(start, len(closes)), closes)]
    return spark.createDataFrame(rows, "date DATE, index_name STRING, close_value DOUBLE")


def test_benchmark_gap_is_padded(spark):
    days = weekdays(dt.date(2024, 1, 1), 4)
    rows = [(days[0], "A", 1.0), (days[2], "A", 2.0), (days[3], "A", 4.0)] + [(d, "B", 1.0) for d in days]
    b = spark.createDataFrame(rows, "date DATE, index_name STRING, close_value DOUBLE")
    got = M.benchmark_daily_returns(b).where("index_name = 'A'").orderBy("date").collect()
    assert [r.return_pct for r in got] == [None, 0.0, 100.0, 100.0]


def test_cagr_over_252_rows(spark):
    values = [100.0] * 251 + [110.0]
    nav = cleaned_nav(spark, values)
    report = M.fund_metrics_report(master(spark), nav, M.benchmark_daily_returns(bench(spark, [1.0, 2.0])))
    assert report.first().cagr_pct == pytest.approx(10.0)


def test_constant_nav_has_no_sharpe_or_sortino(spark):
    nav = cleaned_nav(spark, [10.0] * 40)
    r = M.fund_metrics_report(master(spark), nav, M.benchmark_daily_returns(bench(spark, [1.0, 2.0]))).first()
    assert r.sharpe_ratio is None and r.sortino_ratio is None


def test_one_losing_day_has_no_sortino(spark):
    values = [10.0 + i for i in range(39)] + [5.0]
    nav = cleaned_nav(spark, values)
    r = M.fund_metrics_report(master(spark), nav, M.benchmark_daily_returns(bench(spark, [1.0, 2.0]))).first()
    assert r.sharpe_ratio is not None and r.sortino_ratio is None


def test_drawdown(spark):
    values = [100.0, 120.0, 90.0, 130.0] + [130.0] * 30
    r = M.fund_metrics_report(master(spark), cleaned_nav(spark, values), M.benchmark_daily_returns(bench(spark, [1.0]))).first()
    assert r.max_drawdown_pct == -25.0


def _regression_case(spark, pairs):
    # benchmark returns b_i vary; fund return = 0.01 + 2 * b_i, all in percent
    b = [((i % 7) - 3) * 0.5 for i in range(pairs)]
    closes = [100.0]
    for x in b:
        closes.append(closes[-1] * (1 + x / 100))
    navs = [50.0]
    for x in b:
        navs.append(navs[-1] * (1 + (0.01 + 2 * x) / 100))
    navs += [navs[-1]] * max(0, 31 - len(navs))
    return M.fund_metrics_report(
        master(spark), cleaned_nav(spark, navs), M.benchmark_daily_returns(bench(spark, closes))
    ).first()


def test_alpha_beta_need_thirty_pairs(spark):
    r = _regression_case(spark, 30)
    assert r.beta == pytest.approx(2.0) and r.alpha == pytest.approx(2.52)
    r = _regression_case(spark, 29)
    assert r.beta is None and r.alpha is None


def test_var_and_cvar_interpolate(spark):
    returns = [-5.0, -3.0, 0.0, 1.0, 2.0]
    navs = [100.0]
    for p in returns:
        navs.append(navs[-1] * (1 + p / 100))
    nav = cleaned_nav(spark, navs)
    rows = M._fund_series(master(spark), nav, M.benchmark_daily_returns(bench(spark, [1.0])), 0.95)
    agg = rows.groupBy().agg(F.first("var_p").alias("v"), F.avg(F.when(F.col("p") <= F.col("var_p"), F.col("p"))).alias("c")).first()
    assert agg.v == pytest.approx(-4.6) and agg.c == pytest.approx(-5.0)


def test_thirty_rows_enter_metrics_but_not_var_report(spark):
    nav = cleaned_nav(spark, [10.0 + (i % 3) for i in range(30)])
    assert M.fund_metrics_report(master(spark), nav, M.benchmark_daily_returns(bench(spark, [1.0]))).count() == 1
    assert M.var_cvar_report(nav).count() == 0


def test_percentile_rank_averages_ties(spark):
    df = spark.createDataFrame([(1, 10.0), (2, 20.0), (3, 20.0), (4, 30.0), (5, None)], "amfi_code BIGINT, v DOUBLE")
    got = {r.amfi_code: r.v_rank for r in M.percentile_ranks(df, "amfi_code", [("v", True)]).collect()}
    assert got == {1: 0.25, 2: 0.625, 3: 0.625, 4: 1.0}
    desc = {r.amfi_code: r.v_rank for r in M.percentile_ranks(df, "amfi_code", [("v", False)]).collect()}
    assert desc == {1: 1.0, 2: 0.625, 3: 0.625, 4: 0.25}


def test_rolling_sharpe_starts_at_row_91(spark):
    values = [100.0 * (1 + 0.001 * ((i * 7) % 5 - 2)) for i in range(91)]
    rows = M.rolling_sharpe(cleaned_nav(spark, values)).collect()
    assert len(rows) == 1 and rows[0].rolling_sharpe is not None


def tx(spark, rows):
    full = [
        (inv, d, code, t, amt, "State", "City", "T30", "26-35", "F", 10.0, "UPI", "Verified")
        for inv, d, code, t, amt in rows
    ]
    return spark.createDataFrame(full, TX_DDL)


def _sip_dates(start, gaps):
    out = [start]
    for g in gaps:
        out.append(out[-1] + dt.timedelta(days=g))
    return out


def test_correlation_of_a_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a DOUBLE, b DOUBLE")
    got = {(r.col_a, r.col_b): r.corr for r in E.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "b")] is None and got[("b", "b")] is None


def test_tracking_error_is_zero_when_a_fund_follows_its_index(spark):
    closes = [100.0 * (1 + 0.01 * ((i % 5) - 2)) for i in range(40)]
    nav = cleaned_nav(spark, closes)
    r = M.benchmark_tracking_error(master(spark), nav, M.benchmark_daily_returns(bench(spark, closes))).first()
    assert r.pairs == 39 and r.tracking_error_ann_pct == pytest.approx(0.0, abs=1e-9)
    short = cleaned_nav(spark, closes[:30])
    r = M.benchmark_tracking_error(master(spark), short, M.benchmark_daily_returns(bench(spark, closes[:30]))).first()
    assert r.pairs == 29 and r.tracking_error_ann_pct is None
