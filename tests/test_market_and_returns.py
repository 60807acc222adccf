"""Market share, trailing returns, single-value histograms and feeds with missing columns, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlytics.operators import metrics, profiling, reports
from fundlytics.schemas import RAW_DDL
from fundlytics.sources.tables import conform


def test_market_share_changes_since_the_previous_reported_date(spark):
    a, b = dt.date(2024, 3, 31), dt.date(2024, 6, 30)
    rows = [(a, "A", 60.0), (a, "B", 40.0), (b, "A", 50.0), (b, "B", 40.0), (b, "C", 10.0), (b, "D", None)]
    aum = spark.createDataFrame(rows, "date date, fund_house string, aum_crore double")
    got = {(r.date, r.fund_house): (r.share_pct, r.share_change_pct_points) for r in reports.fund_house_market_share(aum).collect()}
    assert got == {
        (a, "A"): (60.0, None), (a, "B"): (40.0, None), (b, "A"): (50.0, -10.0), (b, "B"): (40.0, 0.0),
        (b, "C"): (10.0, None), (b, "D"): (None, None),
    }


def test_trailing_returns_start_at_the_latest_row_on_or_before_the_day(spark):
    nav = spark.createDataFrame(
        [(1, dt.date(2023, 2, 27), 100.0), (1, dt.date(2023, 3, 1), 500.0), (1, dt.date(2024, 2, 29), 121.0), (2, dt.date(2024, 2, 1), 5.0)],
        "amfi_code bigint, date date, nav double",
    )
    master = spark.createDataFrame([(1, "NIFTY 50 TRI"), (2, None)], "amfi_code bigint, benchmark string")
    closes = spark.createDataFrame(
        [("NIFTY50", dt.date(2021, 2, 26), 100.0), ("NIFTY50", dt.date(2024, 2, 28), 133.1)],
        "index_name string, date date, close_value double",
    )
    got = {r.amfi_code: r for r in metrics.trailing_returns(nav, master, closes).collect()}
    assert (got[1].return_1yr_pct, got[1].return_3yr_pct, got[1].benchmark_3yr_pct) == (21.0, None, 10.0)
    assert (got[2].return_1yr_pct, got[2].benchmark_used, got[2].benchmark_3yr_pct) == (None, "NIFTY100", None)


@pytest.mark.parametrize("bins", [15, 20])
def test_equal_values_fill_one_bin(spark, bins):
    df = spark.createDataFrame([(0.7,)] * 3 + [(None,)], "x double")
    assert [tuple(r) for r in profiling.histogram(df, "x", bins).collect()] == [(1, 0.7, 0.7, 3)]


def test_a_feed_without_a_column_is_refused(spark):
    df = spark.createDataFrame([], RAW_DDL["scheme_performance"]).drop("amfi_code")
    with pytest.raises(ValueError, match="scheme_performance lacks the columns amfi_code"):
        conform(df, "scheme_performance")
