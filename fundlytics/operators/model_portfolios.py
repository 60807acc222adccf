"""The calmest mix of each category's funds.

With the covariances between different funds halved, the variance of a mix w is
half of |A w|^2 + sum(d w^2), where A has one column of centred daily returns
per fund and d holds the funds' variances.  Its dual problem has one unknown
per day and one more, however many funds there are: given those, each fund's
weight follows from its own returns.  So funds stay where they are, and each
Newton step only adds up what they contribute.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlytics.config import TRADING_DAYS
from fundlytics.functions import is_weekday
from fundlytics.functions.lineage import cut_lineage

# A mix is accepted once its variance is proven to lie within this share of the lowest one.
TOLERANCE = 1e-7
MAX_STEPS = 200


def _centred(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(returns as deviations, with -1 as last column; variances) of some funds."""
    returns = np.stack(rows["returns"].to_numpy())
    a = (returns - returns.mean(axis=1, keepdims=True)) / math.sqrt(returns.shape[1] - 1)
    return np.column_stack([a, np.full(len(a), -1.0)]), (a**2).sum(axis=1)


def _categories(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str | None, pd.DataFrame]]:
    for batch in batches:
        for category, rows in batch.groupby("category", dropna=False):
            yield (category if isinstance(category, str) else None), rows


def _contributions(funds: DataFrame, points: dict[str | None, np.ndarray]) -> dict[str | None, np.ndarray]:
    """Per category: sum of b b' / d over the funds with a weight, and as last row sum of b w with sum of d w^2.

    One matrix per category and task comes back, its size given by the days.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for category, rows in _categories(batches):
            if category not in points:
                continue
            b, d = _centred(rows)
            slack = -b @ points[category]
            b, d, slack = b[slack > 0], d[slack > 0], slack[slack > 0]
            own = np.zeros((b.shape[1] + 1, b.shape[1] + 1))
            own[:-1, :-1] = (b / d[:, None]).T @ b
            own[-1] = np.append(b.T @ (slack / d), (slack**2 / d).sum())
            sums[category] = sums.get(category, 0) + own
        if sums:
            yield pd.DataFrame({"category": list(sums), "sums": [s.ravel() for s in sums.values()]})

    total = {}
    for row in funds.mapInPandas(add, "category string, sums array<double>").toLocalIterator():
        side = math.isqrt(len(row.sums))
        total[row.category] = total.get(row.category, 0) + np.array(row.sums).reshape(side, side)
    return total


def _solve(funds: DataFrame, days: int, starts: dict[str | None, float]) -> dict[str | None, tuple[np.ndarray, float, float]]:
    """Per category: the dual point, the sum of the weights it gives, and the variance of that mix."""
    found, best = {}, {}
    trial = {c: np.append(np.zeros(days), mu) for c, mu in starts.items()}
    for _ in range(MAX_STEPS):
        if not trial:
            return found
        sums = _contributions(funds, trial)
        for category, u in list(trial.items()):
            # No fund has a weight at a point that is too far out.
            s = sums.get(category, np.zeros((days + 2, days + 2)))
            pull, squares = s[-1, :-1], s[-1, -1]
            value = (u[:-1] @ u[:-1] + squares) / 2 - u[-1]
            weight = -pull[-1]
            if category in best and (weight <= 0 or value > best[category][1]):
                point, lowest, step = best[category]
                best[category] = (point, lowest, step / 2)
                trial[category] = point + step / 2
                continue
            variance = (pull[:-1] @ pull[:-1] + squares) / weight**2 / 2
            if variance + value <= TOLERANCE * variance:
                found[category] = (u, weight, variance)
                del trial[category]
                continue
            curvature = s[:-1, :-1] + np.diag(np.append(np.ones(days), 0.0))
            gradient = np.append(u[:-1], -1.0) - pull
            step = -np.linalg.solve(curvature, gradient)
            best[category] = (u, value, step)
            trial[category] = u + step
    raise RuntimeError(f"no mix found within {MAX_STEPS} steps for {sorted(map(str, trial))}")


def min_variance_portfolios(master: DataFrame, nav: DataFrame, *, trading_days: int = TRADING_DAYS) -> DataFrame:
    """Weights of the least volatile mix per category, over the twelve full months before the latest NAV's month.

    Funds with a return on every weekday of that year take part, unless their
    return never changes.  Weights are 0 or more and sum to 100.  Covariances
    between different funds count half, so that one best mix exists.
    """
    latest = nav.agg(F.max("date")).first()[0]
    end = latest.replace(day=1) if latest else dt.date(1970, 1, 1)
    start = end.replace(year=end.year - 1)
    days = int(np.busday_count(start, end))
    value = F.struct("date", "daily_return_pct")
    year = nav.where((F.col("date") >= F.lit(start)) & (F.col("date") < F.lit(end)) & is_weekday("date") & F.col("daily_return_pct").isNotNull())
    series = (
        year.groupBy("amfi_code")
        .agg(F.sort_array(F.collect_list(value)).getField("daily_return_pct").alias("returns"))
        .where((F.size("returns") == days) & (F.array_min("returns") < F.array_max("returns")))
    )
    funds = cut_lineage(master.select("category", "amfi_code").join(series, "amfi_code").select("category", "amfi_code", "returns"))

    def precision(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for category, rows in _categories(batches):
            yield pd.DataFrame({"category": [category], "p": [(1 / _centred(rows)[1]).sum()]})

    starts = funds.mapInPandas(precision, "category string, p double").groupBy("category").agg(F.sum("p").alias("p"))
    mixes = _solve(funds, days, {r.category: 1 / r.p for r in starts.collect()})

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for category, rows in _categories(batches):
            (u, weight, variance), (b, d) = mixes[category], _centred(rows)
            yield pd.DataFrame({
                "category": category, "amfi_code": rows["amfi_code"], "weight_pct": 100 * np.maximum(-b @ u, 0) / d / weight,
                "volatility_pct": math.sqrt(trading_days * variance),
            })

    return funds.mapInPandas(weigh, "category string, amfi_code bigint, weight_pct double, volatility_pct double")
