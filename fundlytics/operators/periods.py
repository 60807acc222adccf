"""Return and risk of funds over any period of whole months."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_RETURNS = 30
TAIL = 0.05
COLUMNS = "amfi_code bigint, start_month string, end_month string, days bigint, return_pct double, max_drawdown_pct double, var_95_daily_pct double"


def _periods_of_fund(rows: pd.DataFrame) -> pd.DataFrame:
    """All periods of one fund, from one block of figures per month.

    A period that grows by a month only needs that month's highest, lowest
    and last NAV, its own drawdown, and how many of its returns lie below
    each of the fund's returns.
    """
    rows = rows.sort_values("date")
    nav, returns = rows["nav"].to_numpy(float), rows["daily_return_pct"].to_numpy(float)
    names, first = np.unique(rows["month"].to_numpy(str), return_index=True)
    last, n = np.append(first[1:], len(rows)) - 1, len(names)
    month = np.repeat(np.arange(n), last - first + 1)

    known = np.flatnonzero(~np.isnan(returns))
    ordered = known[np.argsort(returns[known], kind="stable")]
    below = np.zeros((n + 1, len(ordered)), np.int32)
    below[month[ordered] + 1, np.arange(len(ordered))] = 1
    below = below.cumsum(axis=0).cumsum(axis=1)  # returns of the months before, up to each rank

    base = nav[np.maximum(first - 1, 0)]  # the NAV before the month, or else its first
    highest, deepest, found = base.copy(), np.zeros(n), []
    for end in range(n):
        values = nav[first[end] : last[end] + 1]
        own = (values / np.maximum.accumulate(values) - 1).min()
        starts = np.arange(end + 1)
        deepest[starts] = np.minimum(deepest[starts], np.minimum(own, values.min() / highest[starts] - 1))
        highest[starts] = np.maximum(highest[starts], values.max())
        counts = below[end + 1] - below[starts]
        days = counts[:, -1] if len(ordered) else np.zeros(end + 1, int)
        var = np.full(end + 1, np.nan)
        for s in np.flatnonzero(days >= MIN_RETURNS):
            var[s] = returns[ordered[np.searchsorted(counts[s], np.ceil(TAIL * days[s]))]]
        found.append(pd.DataFrame({
            "start_month": names[starts], "end_month": names[end], "days": days,
            "return_pct": (values[-1] / base[starts] - 1) * 100, "max_drawdown_pct": deepest[starts] * 100, "var_95_daily_pct": var,
        }))
    every = pd.concat(found)
    every.insert(0, "amfi_code", rows["amfi_code"].iloc[0])
    return every


def fund_risk_by_period(nav: DataFrame) -> DataFrame:
    """Return, maximum drawdown and daily value at risk per fund and period of months with rows.

    A period starts from the fund's last NAV before it, if there is one.
    Value at risk is the return that a twentieth of the period's returns do
    not exceed; it is null below 30 returns.  A fund's series is bounded by
    the calendar, so funds are worked on one at a time.
    """
    rows = nav.where("nav IS NOT NULL").select("amfi_code", "date", F.date_format("date", "yyyy-MM").alias("month"), "nav", "daily_return_pct")
    found = rows.groupBy("amfi_code").applyInPandas(_periods_of_fund, COLUMNS)
    return found.withColumn("var_95_daily_pct", F.nanvl("var_95_daily_pct", F.lit(None).cast("double")))
