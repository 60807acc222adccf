"""Open positions, sector exposure, SIP survival, risk by period and rows without dates, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import numpy as np

from fundlytics.operators import cleaning, metrics, reports
from fundlytics.operators.cleaning import daily_returns

from tests.helpers import assert_same_rows


def test_index_rows_without_a_name_or_date(spark):
    d1, d2 = dt.date(2022, 1, 3), dt.date(2022, 1, 4)
    rows = [(d1, "A", 100.0, 1), (d2, "A", 110.0, 2), (d1, None, 5.0, 3), (None, "A", 7.0, 4), (None, "A", 8.0, 5), (d2, "B", 0.0, 6)]
    clean = cleaning.clean_benchmark_indices(spark.createDataFrame(rows, "date date, index_name string, close_value double, line_no bigint"))
    assert_same_rows(clean.collect(), [(d1, "A", 100.0), (d2, "A", 110.0), (d1, None, 5.0), (None, "A", 7.0)])
    assert_same_rows(metrics.benchmark_daily_returns(clean).collect(), [("A", d1, None), ("A", d2, 10.0)])


def test_market_share_keeps_rows_without_a_date_or_house(spark):
    d1, d2 = dt.date(2022, 3, 31), dt.date(2022, 6, 30)
    rows = [(d1, "A", 30.0), (d1, None, 10.0), (d2, "A", 10.0), (d2, None, 10.0), (None, "A", 4.0)]
    got = reports.fund_house_market_share(spark.createDataFrame(rows, "date date, fund_house string, aum_crore double")).collect()
    expected = [(d1, "A", 30.0, 75.0, None), (d1, None, 10.0, 25.0, None), (d2, "A", 10.0, 50.0, -25.0), (d2, None, 10.0, 50.0, 25.0), (None, "A", 4.0, 100.0, None)]
    assert_same_rows(got, expected)
