"""Skew-handling paths checked against brute force on small built inputs."""

from __future__ import annotations

import re

import numpy as np
import pytest

from fundlytics.functions.quantiles import exact_quantiles
from fundlytics.operators import cleaning
from fundlytics.operators.cleaning import PARTS_PER_SHUFFLE, ROWS_PER_TASK, dedup_exact
from fundlytics.plans import advanced, eda, reports
from tests.conftest import data_dir


def test_exact_quantiles_with_a_hot_value(spark):
    rng = np.random.default_rng(7)
    values = list(rng.normal(size=600).round(3)) + [0.5] * 300 + [None] * 5
    rows = [("a", None if v is None else float(v)) for v in values] + [("b", 2.0), ("c", None)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    qs = (0.0, 0.25, 0.5, 0.75, 1.0)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", qs, partitions=7).collect()}
    a = np.array([v for v in values if v is not None])
    for i, q in enumerate(qs):
        assert got["a"][f"q{i}"] == pytest.approx(float(np.quantile(a, q)))
        assert got["b"][f"q{i}"] == 2.0
    assert "c" not in got


def test_whole_rows_are_dealt_out_before_they_are_grouped(spark):
    rows = [(f"i{i % 50}", i % 50, None if i % 3 else -0.0 if i % 2 else 0.0) for i in range(600)]
    df = spark.createDataFrame(rows, "who STRING, fund BIGINT, amount DOUBLE")
    many = dedup_exact(df, 40 * ROWS_PER_TASK)
    assert many.rdd.getNumPartitions() == 40
    # One exchange, below both aggregates: no task groups the rows of its whole input file.
    plan = many._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("RepartitionBy" if "RepartitionBy" in plan else "Exchange") > plan.rindex("HashAggregate")
    assert sorted(map(str, many.collect())) == sorted(map(str, df.distinct().collect()))


def test_a_task_groups_a_million_whole_rows_at_most(spark):
    df = spark.createDataFrame([("a", 1)], "who STRING, fund BIGINT")
    assert dedup_exact(df, 40_000_000).rdd.getNumPartitions() == 40


def test_many_whole_rows_are_dealt_out_in_several_passes(spark):
    rows = [(f"i{i % 50}", i % 50, None if i % 3 else -0.0 if i % 2 else 0.0) for i in range(600)]
    df = spark.createDataFrame(rows + [(None, None, None)] * 2, "who STRING, fund BIGINT, amount DOUBLE")
    found = dedup_exact(df, 2 * PARTS_PER_SHUFFLE * ROWS_PER_TASK)
    assert found.rdd.getNumPartitions() == 2 * PARTS_PER_SHUFFLE + 1
    # No shuffle has so many partitions that a task sorts its rows in memory to deal them out.
    plan = found._jdf.queryExecution().executedPlan().toString()
    dealt = [int(n) for n in re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)]
    assert set(dealt) == {PARTS_PER_SHUFFLE, PARTS_PER_SHUFFLE + 1} and max(dealt) <= 200
    assert sorted(map(str, found.collect())) == sorted(map(str, df.distinct().collect()))


@pytest.mark.parametrize(
    "report",
    [
        eda.transaction_type_share,
        reports.transaction_type_split,
        reports.transactions_by_state,
        advanced.fund_flow_trend,
        eda.categorical_summary,
        advanced.distinct_investors_by_state_approx,
        advanced.sip_lapse_by_cohort,
        advanced.investor_cohorts,
        advanced.fund_house_flows,
        reports.avg_sip_by_age_group,
    ],
)
def test_reports_are_the_same_whatever_passes_deal_out_the_transactions(spark, monkeypatch, report):
    rows = lambda: sorted(map(str, report(spark, data_dir("sf0.001")).collect()))
    at_once = rows()
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 500)
    monkeypatch.setattr(cleaning, "PARTS_PER_SHUFFLE", 5)
    assert rows() == at_once
