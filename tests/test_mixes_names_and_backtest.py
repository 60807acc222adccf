"""Model portfolios, index exposure, fund names and the score's backtest, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np

from fundlytics.config import STYLE_INDICES
from fundlytics.operators import backtest, fund_names, index_exposure, model_portfolios
from fundlytics.schemas import raw_schema

from tests.helpers import assert_same_rows, close

RETURNS_DDL = "amfi_code bigint, date date, daily_return_pct double"


def weekdays(first: dt.date, last: dt.date) -> list[dt.date]:
    days = (first + dt.timedelta(i) for i in range((last - first).days + 1))
    return [d for d in days if d.weekday() < 5]


def least_variance(c: np.ndarray) -> float:
    """The lowest variance of any mix, by trying every set of funds."""
    found = []
    for size in range(1, len(c) + 1):
        for chosen in itertools.combinations(range(len(c)), size):
            w = np.linalg.solve(c[np.ix_(chosen, chosen)], np.ones(size))
            if (w >= 0).all():
                found.append(1 / w.sum())
    return min(found)


def test_mixes_are_the_calmest(spark):
    draw = np.random.default_rng(1)
    year = weekdays(dt.date(2024, 3, 1), dt.date(2025, 2, 28))
    market = draw.normal(0, 1, len(year))
    series = {f: market * draw.uniform(0.2, 1.5) + draw.normal(0, draw.uniform(0.01, 0.8), len(year)) for f in range(12)}
    series[12], series[13] = np.zeros(len(year)), draw.normal(0, 0.001, len(year))
    rows = [(f, d, float(r)) for f, values in series.items() for d, r in zip(year, values)]
    rows = [r for r in rows if r[:2] != (13, year[50])]  # fund 13 lacks a day
    rows += [(0, dt.date(2025, 3, 3), 50.0), (1, dt.date(2024, 2, 29), 50.0), (2, dt.date(2025, 3, 4), None)]
    category = {f: None if f == 11 else "Debt" if f < 5 else "Equity" for f in range(14)}
    master = spark.createDataFrame([(f, c) for f, c in category.items()], "amfi_code bigint, category string")
    got = model_portfolios.min_variance_portfolios(master, spark.createDataFrame(rows, RETURNS_DDL).repartition(5)).collect()
    assert {(r.category, r.amfi_code) for r in got} == {(category[f], f) for f in range(12)} and len(got) == 12
    for name in ("Debt", "Equity", None):
        own = [r for r in got if r.category == name]
        c = np.cov([series[r.amfi_code] for r in own]).reshape(len(own), len(own)) / 2
        c += np.diag(np.diag(c))
        w = np.array([r.weight_pct for r in own]) / 100
        assert (w >= 0).all() and abs(w.sum() - 1) < 1e-9
        assert all(close(r.volatility_pct, math.sqrt(252 * w @ c @ w)) for r in own)
        assert w @ c @ w <= least_variance(c) * (1 + 1e-6)


def test_no_mix_without_rows(spark):
    master = spark.createDataFrame([(1, "Debt")], "amfi_code bigint, category string")
    assert model_portfolios.min_variance_portfolios(master, spark.createDataFrame([], RETURNS_DDL)).collect() == []


def test_exposure_equals_least_squares(spark):
    draw = np.random.default_rng(2)
    days = weekdays(dt.date(2024, 1, 1), dt.date(2024, 6, 28))
    names = list(STYLE_INDICES.values())
    index = {n: draw.normal(0, 1, len(days)) for n in names}
    index["NIFTY_MIDCAP150"][:93] = 0.0  # no single fit for the first windows
    fund = {1: (index["NIFTY100"] + index["CRISIL_GILT"]) / 2, 2: draw.normal(0, 1, len(days)), 3: np.full(len(days), 0.1), 4: draw.normal(0, 1, 60)}
    bench = [(n, d, None if (n, i) == ("BSE_SMALLCAP", 7) else float(v)) for n in names for i, (d, v) in enumerate(zip(days, index[n]))]
    nav = [(f, d, float(r)) for f, values in fund.items() for d, r in zip(days, values)]
    got = index_exposure.rolling_index_exposure(
        spark.createDataFrame(nav, RETURNS_DDL), spark.createDataFrame(bench, "index_name string, date date, return_pct double")
    )
    kept = [i for i in range(len(days)) if i != 7]
    expected = []
    for f in (1, 2, 3):
        for end in range(90, len(kept) + 1):
            at = kept[end - 90 : end]
            x, y = np.column_stack([index[n][at] for n in names]), fund[f][at]
            if np.ptp(x, axis=0).min() == 0:
                expected.append((f, days[at[-1]], *[None] * 5))
                continue
            full = np.column_stack([np.ones(90), x])
            b = np.linalg.lstsq(full, y, rcond=None)[0]
            fit = None if f == 3 else 1 - ((y - full @ b) ** 2).sum() / ((y - y.mean()) ** 2).sum()
            expected.append((f, days[at[-1]], *b[1:].tolist(), fit))
    assert any(r[2] is None for r in expected) and any(r[2] is not None for r in expected)
    order = lambda r: (r[0], r[1])
    for g, e in zip(sorted(map(tuple, got.collect()), key=order), sorted(expected, key=order), strict=True):
        assert all(close(a, b) for a, b in zip(g, e)), (g, e)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_names_match_as_when_all_are_compared(spark):
    draw = random.Random(3)
    words = ["growth", "debt", "fund", "direct", "plan", "blue", "chip", "aa", "gilt", "b"]
    known = {i: " ".join(draw.choices(words, k=draw.randrange(1, 6))) for i in range(60)}
    known |= {60: None, 61: "", 62: known[5], 63: "a", 64: "aaaaaaaaaa"}

    def misspelt(name: str) -> str:
        letters = list(name)
        for _ in range(draw.randrange(0, 2 + len(letters) // 4)):
            at = draw.randrange(len(letters) + 1)
            letters[at : at + draw.randrange(2)] = draw.choice(["", "x", "a"])
        return "".join(letters)

    unknown = [(1000 + i, misspelt(known[draw.randrange(60)])) for i in range(150)]
    unknown += [(2000, None), (2001, "  "), (2002, "A"), (2003, "aaaaaaaa"), (2004, known[5].upper().replace(" ", " \t ")), (3, "known code")]
    plain = lambda s: " ".join((s or "").lower().split())
    expected = set()
    for code, name in unknown:
        if code in known or not plain(name):
            continue
        name = plain(name)
        near = {f: 1 - edits(name, n) / max(len(name), len(n)) for f, n in known.items() if n}
        best = max(near.values())
        expected |= {(code, name, f, s) for f, s in near.items() if s == best} if best >= 0.8 else {(code, name, None, None)}
    master = spark.createDataFrame(list(known.items()), "amfi_code bigint, scheme_name string")
    performance = spark.createDataFrame(unknown + unknown[:9], "amfi_code bigint, scheme_name string")
    assert any(r[2] is None for r in expected) and any(r[3] and r[3] < 1 for r in expected)
    assert_same_rows(fund_names.unknown_fund_matches(performance, master).collect(), expected)


def test_names_are_compared_in_many_tasks(spark):
    frame = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    known = [f"made-up fund number {i}" for i in range(200)]
    found = fund_names.similar_names(frame(["made-up fund numbre 7"]), frame(known))
    assert found.rdd.getNumPartitions() >= int(spark.conf.get("spark.sql.shuffle.partitions"))
    expected = {n for n in known if edits("made-up fund numbre 7", n) * 5 <= max(21, len(n))}
    assert {r.right for r in found.collect()} == expected and found.count() == len(expected)


def test_past_scores_ignore_what_came_later(spark):
    draw = random.Random(4)
    master = spark.createDataFrame(
        [(f, f"house {f}", f"fund {f}", "Equity", "Large Cap", "NIFTY 100 TRI", 0.5 + f / 10) for f in range(7)],
        "amfi_code bigint, fund_house string, scheme_name string, category string, sub_category string, benchmark string, expense_ratio_pct double",
    )
    days = weekdays(dt.date(2022, 10, 3), dt.date(2024, 2, 1))
    navs = {(f, d): 100 * draw.uniform(0.9, 1.1) for f in range(7) for d in days if f or d.year < 2023}
    closes = [(d, "NIFTY100", 100 * draw.uniform(0.9, 1.1)) for d in days]

    def run(later: float):
        """All values after 2022 are multiplied."""
        scale = lambda d, v: v * (later if d.year > 2022 else 1)
        nav = [(f, d, scale(d, v), i) for i, ((f, d), v) in enumerate(navs.items())]
        bench = [(d, n, scale(d, v), i) for i, (d, n, v) in enumerate(closes)]
        found = backtest.scorecard_backtest(
            master, spark.createDataFrame(nav, raw_schema("nav_history")), spark.createDataFrame(bench, raw_schema("benchmark_indices"))
        )
        return found, sorted(found.collect(), key=lambda r: (r.score_quintile, -r.fund_score, r.amfi_code))

    found, rows = run(1.0)
    assert [r.score_year for r in rows] == [2022] * 7
    assert [r.score_quintile for r in rows] == [1, 2, 3, 3, 4, 5, 5]
    last = lambda f, year: [v for (g, d), v in navs.items() if g == f and d.year == year][-1:]
    for r in rows:
        after = last(r.amfi_code, 2023)
        assert close(r.next_year_return_pct, (after[0] / last(r.amfi_code, 2022)[0] - 1) * 100 if after else None)
    doubled = run(2.0)[1]
    assert [r[:4] for r in doubled] == [r[:4] for r in rows]
    best = [r.next_year_return_pct for r in rows if r.score_quintile == 3 and r.next_year_return_pct is not None]
    mean = backtest.returns_by_quintile(found).where("score_quintile = 3").first()
    assert mean.funds == 2 and close(mean.mean_return_pct, sum(best) / len(best))
