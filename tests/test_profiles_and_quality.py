"""Profiles, sketches and quarantine checked against brute-force pandas/NumPy versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundlytics.operators import profiling as E
from fundlytics.plans import advanced, eda, quality
from fundlytics.plans.context import FundData

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return FundData(spark, data_dir("odd"))


def _pdf(df):
    return df.toPandas()


def test_null_and_duplicate_counts_match_pandas(spark, odd):
    tables = odd.all_cleaned()
    nulls = {(r.table_name, r.column_name): r.null_count for r in E.null_counts(tables).collect()}
    dups = {r.table_name: r.duplicate_rows for r in E.duplicate_counts(tables).collect()}
    for name, df in tables.items():
        p = _pdf(df)
        for c in p.columns:
            n = int(p[c].isna().sum())
            assert nulls.get((name, c), 0) == n, (name, c)
        assert dups[name] == int(p.astype(object).where(p.notna(), "<null>").duplicated().sum()), name


def test_only_rows_whose_hash_repeats_are_compared(spark, scratch):
    rows = [(f"i{i}", None, float(i)) for i in range(200)]
    rows += [("a", None, 0.0), ("a", None, -0.0), (None, "a", 0.0), ("b", "b", None), ("b", "b", None), ("b", "b", None)]
    path = f"{scratch}/rows"
    spark.createDataFrame(rows, "x STRING, y STRING, z DOUBLE").write.parquet(path)
    stored = spark.read.parquet(path)
    suspects = E.possible_repeats(stored)
    assert suspects.columns == stored.columns
    assert {r.x for r in suspects.collect()} <= {"a", "b", None}
    assert [r.duplicate_rows for r in E.duplicate_counts({"t": suspects}).collect()] == [3]
    assert E.duplicate_counts({"t": stored}).collect() == E.duplicate_counts({"t": suspects}).collect()
    none = E.possible_repeats(stored.where("x LIKE 'i%'"))
    assert [r.duplicate_rows for r in E.duplicate_counts({"t": none}).collect()] == [0]


def test_numeric_summary_matches_pandas(spark, odd):
    tables = {k: odd.cleaned(k) for k in ("scheme_performance", "portfolio_holdings", "monthly_sip_inflows")}
    got = {(r.table_name, r.column_name): r for r in E.numeric_summary(tables).collect()}
    for name, df in tables.items():
        p = _pdf(df)
        for c in E.numeric_columns(df):
            s = pd.to_numeric(p[c], errors="coerce").dropna().astype(float)
            r = got[(name, c)]
            assert r["count"] == len(s)
            if len(s):
                assert r["mean"] == pytest.approx(s.mean())
                assert r["min"] == s.min() and r["max"] == s.max()
                for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
                    assert r[col] == pytest.approx(float(np.quantile(s, q)))
                if len(s) > 1:
                    assert r["std"] == pytest.approx(s.std(ddof=1))


def test_categorical_summary_matches_pandas(spark, odd):
    tables = {"fund_master": odd.fund_master, "portfolio_holdings": odd.portfolio_holdings}
    got = {(r.table_name, r.column_name): r for r in E.categorical_summary(tables).collect()}
    for name, df in tables.items():
        p = _pdf(df)
        for c in E.string_columns(df):
            s = p[c].dropna()
            r = got[(name, c)]
            assert (r["count"], r["unique"]) == (len(s), s.nunique())
            if len(s):
                vc = s.value_counts()
                best = min(vc[vc == vc.max()].index)
                assert (r["top"], r["freq"]) == (best, int(vc.max()))


def test_histograms_match_numpy(spark, odd):
    p = _pdf(odd.scheme_performance)
    for column, bins in (("expense_ratio_pct", 15), ("sharpe_ratio", 20)):
        x = p[column].dropna().astype(float).to_numpy()
        counts, edges = np.histogram(x, bins=bins)
        got = E.histogram(odd.scheme_performance, column, bins).orderBy("bin").collect()
        assert [r["count"] for r in got] == counts.tolist()
        assert got[0].bin_low == pytest.approx(edges[0]) and got[-1].bin_high == pytest.approx(edges[-1])
        assert sum(r["count"] for r in got) == len(x)


def test_density_matches_brute_force(spark, odd):
    p = _pdf(odd.scheme_performance)
    x = p["sharpe_ratio"].dropna().astype(float).to_numpy()
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = np.linspace(x.min(), x.max(), 200)
    expected = np.exp(-(((grid[:, None] - x[None, :]) / h) ** 2) / 2).sum(axis=1) / (h * math.sqrt(2 * math.pi))
    expected *= (x.max() - x.min()) / 20
    got = E.density_curve(odd.scheme_performance, "sharpe_ratio", 20).orderBy("point").collect()
    assert len(got) == 200
    assert np.allclose([r.density_count for r in got], expected, rtol=1e-9)
    assert np.allclose([r.x for r in got], grid, rtol=1e-12)


def test_correlation_matrix_matches_pairwise_pandas(spark, odd):
    p = _pdf(odd.scheme_performance)[list(E.CORRELATION_COLUMNS)].astype(float)
    got = {(r.col_a, r.col_b): r.corr for r in E.correlation_matrix(odd.scheme_performance).collect()}
    assert len(got) == 169
    expected = p.corr(method="pearson", min_periods=2)
    for a in E.CORRELATION_COLUMNS:
        for b in E.CORRELATION_COLUMNS:
            e = expected.loc[a, b]
            if pd.isna(e):
                assert got[(a, b)] is None
            else:
                assert got[(a, b)] == pytest.approx(e, abs=1e-9)
                assert got[(a, b)] == got[(b, a)]


def test_approximate_distinct_investors(spark, odd):
    got = {r.state: r for r in advanced.distinct_investors_by_state_approx(spark, data_dir("odd")).collect()}
    exact = (
        odd.investor_transactions.groupBy("state")
        .agg(F.count_distinct("investor_id").alias("n"), F.count(F.lit(1)).alias("t"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        g = got[r.state]
        assert g.transactions == r.t
        if r.n < 100:
            assert g.investors_est == r.n
        else:
            assert abs(g.investors_est - r.n) <= 0.05 * r.n


def test_approximate_quartiles_are_within_one_percent_of_rank(spark, odd):
    got = {(r.table_name, r.column_name): r for r in eda.numeric_summary_approx(spark, data_dir("odd")).collect()}
    for table, column in (("nav_history", "nav"), ("investor_transactions", "amount_inr")):
        s = np.sort(_pdf(odd.cleaned(table).select(column))[column].dropna().astype(float).to_numpy())
        r = got[(table, column)]
        assert r["count"] == len(s) and r["min"] == s[0] and r["max"] == s[-1]
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            exact_rank = math.ceil(q * len(s))
            lo, hi = np.searchsorted(s, r[col], "left") + 1, np.searchsorted(s, r[col], "right")
            assert min(abs(exact_rank - lo), abs(exact_rank - hi)) <= 0.01 * len(s) or lo <= exact_rank <= hi


def test_rejected_transactions_complete_the_cleaned_table(spark, odd):
    rejected = quality.rejected_transactions(spark, data_dir("odd"))
    raw = odd.raw("investor_transactions").count()
    assert rejected.count() + odd.investor_transactions.count() == raw
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"bad_amount", "unknown_fund", "repeat"}


def test_rejected_nav_rows_are_the_raw_rows_that_do_not_survive(spark, odd):
    from fundlytics.operators.cleaning import surviving_nav_rows

    raw = odd.raw("nav_history")
    rejected = quality.rejected_nav_rows(spark, data_dir("odd"))
    assert rejected.count() + surviving_nav_rows(raw, odd.fund_master).count() == raw.count()


def test_data_quality_report_has_every_check(spark, odd):
    got = {(r.table_name, r.check_name): r.violations for r in quality.data_quality_report(spark, data_dir("odd")).collect()}
    assert len(got) == 10 and all(v >= 0 for v in got.values())
    raw_nav = odd.raw("nav_history")
    orphans = raw_nav.where("amfi_code IS NOT NULL").join(odd.fund_master, "amfi_code", "left_anti").count()
    assert got[("nav_history", "orphan_code")] == orphans
