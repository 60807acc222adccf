"""Return and risk metrics per fund, the scorecard, and the tables behind charts.

Execution shape of the metrics report: the cleaned NAV is already hash
partitioned by fund and sorted by date (its fill and return windows), the
fund-to-index map and the index returns are small and left to Spark to
broadcast by their size, and the running-max and percentile windows plus the final per-fund aggregate reuse
that same partitioning, so no further NAV shuffle happens.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlytics.config import (
    BENCHMARK_MAP,
    DEFAULT_BENCHMARK,
    GROWTH_BENCHMARK,
    GROWTH_BENCHMARK_LABEL,
    MIN_NAV_ROWS,
    MIN_REGRESSION_PAIRS,
    MIN_VAR_RETURNS,
    RISK_FREE_RATE,
    ROLLING_WINDOW,
    SCORE_WEIGHTS,
    TRADING_DAYS,
    VAR_CONFIDENCE,
)
from fundlytics.functions import round_half_even, safe_div

METRIC_COLUMNS = (
    "amfi_code",
    "scheme_name",
    "fund_house",
    "category",
    "sub_category",
    "benchmark_used",
    "cagr_pct",
    "std_dev_ann_pct",
    "sharpe_ratio",
    "sortino_ratio",
    "alpha",
    "beta",
    "max_drawdown_pct",
    "var_95_daily_pct",
    "cvar_95_daily_pct",
    "expense_ratio_pct",
)

SCORECARD_COLUMNS = (
    "amfi_code",
    "scheme_name",
    "fund_house",
    "category",
    "sub_category",
    "cagr_pct",
    "sharpe_ratio",
    "alpha",
    "beta",
    "max_drawdown_pct",
    "expense_ratio_pct",
    "fund_score",
)


def fund_benchmark_map(
    master: DataFrame, mapping: dict[str, str] = BENCHMARK_MAP, default: str = DEFAULT_BENCHMARK
) -> DataFrame:
    """Each fund's benchmark label mapped to the index series used for alpha and beta."""
    pairs = []
    for label, index in mapping.items():
        pairs += [F.lit(label), F.lit(index)]
    lookup = F.create_map(*pairs)
    used = F.when(F.col("benchmark").isNull(), F.lit(default)).otherwise(
        F.coalesce(F.try_element_at(lookup, F.col("benchmark")), F.lit(default))
    )
    return master.select("amfi_code", "benchmark", used.alias("benchmark_used"))


def benchmark_daily_returns(bench: DataFrame) -> DataFrame:
    """Percent return of every index on the shared calendar of all index dates.

    The calendar is every date on which any index has a close.  Each index's
    close is padded forward over the calendar, so a missing day returns 0 and
    the next close carries the whole move.  The index-name list is a scalar
    subquery over the table (bounded by the number of indices), and each date
    groups at most one close per index, so no step pairs unbounded sets.
    Closes without an index name or a date are left out.
    """
    bench = bench.where("index_name IS NOT NULL AND date IS NOT NULL")
    names = bench.agg(F.sort_array(F.collect_set("index_name")).alias("names"))
    per_date = bench.groupBy("date").agg(
        F.map_from_entries(F.collect_list(F.struct("index_name", "close_value"))).alias("closes")
    )
    grid = per_date.select("date", "closes", F.explode(names.scalar()).alias("index_name"))
    grid = grid.select("index_name", "date", F.try_element_at("closes", F.col("index_name")).alias("close"))
    w = Window.partitionBy("index_name").orderBy("date")
    padded = grid.withColumn(
        "padded",
        F.last("close", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    ret = (safe_div(F.col("padded"), F.lag("padded").over(w)) - 1) * 100
    return padded.select("index_name", "date", ret.alias("return_pct"))


def _fund_series(
    master: DataFrame,
    nav: DataFrame,
    bench_returns: DataFrame,
    confidence: float,
) -> DataFrame:
    """Cleaned NAV rows with the fund's benchmark return, drawdown and VaR attached."""
    fmap = fund_benchmark_map(master).select("amfi_code", "benchmark_used")
    bret = bench_returns.select(
        F.col("index_name").alias("benchmark_used"), "date", F.col("return_pct").alias("bench_pct")
    )
    rows = nav.join(fmap, "amfi_code").join(bret, ["benchmark_used", "date"], "left")
    w = Window.partitionBy("amfi_code").orderBy("date")
    whole = Window.partitionBy("amfi_code")
    run_max = F.max("nav").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(
        "amfi_code",
        "date",
        "nav",
        F.col("daily_return_pct").alias("p"),
        "bench_pct",
        (safe_div(F.col("nav"), run_max) - 1).alias("drawdown"),
        F.percentile("daily_return_pct", F.lit(1.0 - confidence)).over(whole).alias("var_p"),
    )


def fund_metrics_raw(
    master: DataFrame,
    nav: DataFrame,
    bench_returns: DataFrame,
    *,
    risk_free: float = RISK_FREE_RATE,
    trading_days: int = TRADING_DAYS,
    min_rows: int = MIN_NAV_ROWS,
    min_pairs: int = MIN_REGRESSION_PAIRS,
    confidence: float = VAR_CONFIDENCE,
) -> DataFrame:
    """Unrounded metrics per fund with at least ``min_rows`` cleaned NAV rows."""
    s = _fund_series(master, nav, bench_returns, confidence)
    r = F.col("p") / 100
    agg = (
        s.groupBy("amfi_code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by("nav", "date").alias("first_nav"),
            F.max_by("nav", "date").alias("last_nav"),
            F.avg(r).alias("mean_r"),
            F.stddev_samp(r).alias("sd_r"),
            F.stddev_samp("p").alias("sd_p"),
            F.stddev_samp(F.when(r < 0, r)).alias("sd_loss"),
            F.count(F.when(r < 0, r)).alias("n_loss"),
            F.min("drawdown").alias("mdd"),
            F.first("var_p").alias("var_p"),
            F.avg(F.when(F.col("p") <= F.col("var_p"), F.col("p"))).alias("cvar_p"),
            F.regr_slope("p", "bench_pct").alias("slope"),
            F.regr_intercept("p", "bench_pct").alias("intercept"),
            F.regr_count("p", "bench_pct").alias("pairs"),
        )
        .where(F.col("n") >= min_rows)
    )
    sqrt_days = math.sqrt(trading_days)
    excess = F.col("mean_r") * trading_days - risk_free
    growth = safe_div(F.col("last_nav"), F.col("first_nav"))
    cagr = F.when(
        F.col("first_nav") > 0, (F.pow(growth, safe_div(F.lit(float(trading_days)), F.col("n"))) - 1) * 100
    )
    enough_pairs = F.col("pairs") >= min_pairs
    metrics = agg.select(
        "amfi_code",
        cagr.alias("cagr_pct"),
        (F.col("sd_p") * sqrt_days).alias("std_dev_ann_pct"),
        safe_div(excess, F.col("sd_r") * sqrt_days).alias("sharpe_ratio"),
        F.when(F.col("n_loss") >= 2, safe_div(excess, F.col("sd_loss") * sqrt_days)).alias("sortino_ratio"),
        F.when(enough_pairs, F.col("intercept") * trading_days).alias("alpha"),
        F.when(enough_pairs, F.col("slope")).alias("beta"),
        (F.col("mdd") * 100).alias("max_drawdown_pct"),
        F.col("var_p").alias("var_95_daily_pct"),
        F.col("cvar_p").alias("cvar_95_daily_pct"),
    )
    attrs = master.select(
        "amfi_code", "scheme_name", "fund_house", "category", "sub_category", "expense_ratio_pct"
    ).join(fund_benchmark_map(master).select("amfi_code", "benchmark_used"), "amfi_code")
    return metrics.join(attrs, "amfi_code").select(*METRIC_COLUMNS)


def fund_metrics_report(master: DataFrame, nav: DataFrame, bench_returns: DataFrame, **kwargs) -> DataFrame:
    """Per-fund CAGR, volatility, Sharpe, Sortino, alpha, beta, drawdown, VaR, CVaR (2 dp)."""
    raw = fund_metrics_raw(master, nav, bench_returns, **kwargs)
    rounded = {
        "cagr_pct",
        "std_dev_ann_pct",
        "sharpe_ratio",
        "sortino_ratio",
        "alpha",
        "beta",
        "max_drawdown_pct",
        "var_95_daily_pct",
        "cvar_95_daily_pct",
    }
    return raw.select(*[round_half_even(c, 2).alias(c) if c in rounded else F.col(c) for c in METRIC_COLUMNS])


def percentile_ranks(df: DataFrame, key: str, specs: Sequence[tuple[str, bool]]) -> DataFrame:
    """Average-tie percentile rank of each column, one row per key.

    rank = (number of smaller values + (ties + 1) / 2) / non-null count, so
    10, 20, 20, 30, NULL rank 0.25, 0.625, 0.625, 1.0, NULL.  A descending
    column ranks its negated value.  Ranking runs on (value, count) pairs, so
    the window sorts distinct values only, one partition per column.
    """
    entries = [
        F.struct(F.lit(name).alias("metric"), (F.col(name) if asc else -F.col(name)).alias("v"))
        for name, asc in specs
    ]
    long = df.select(key, F.explode(F.array(*entries)).alias("e")).select(key, "e.metric", "e.v")
    long = long.where(F.col("v").isNotNull())
    counts = long.groupBy("metric", "v").agg(F.count(F.lit(1)).alias("c"))
    below = Window.partitionBy("metric").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy("metric")
    ranked = counts.select(
        "metric",
        "v",
        (
            (F.coalesce(F.sum("c").over(below), F.lit(0)) + (F.col("c") + 1) / 2.0) / F.sum("c").over(total)
        ).alias("pct"),
    )
    names = [name for name, _ in specs]
    return (
        long.join(ranked, ["metric", "v"])
        .groupBy(key)
        .pivot("metric", names)
        .agg(F.first("pct"))
        .select(key, *[F.col(n).alias(f"{n}_rank") for n in names])
    )


def scored_metrics(metrics: DataFrame, weights=SCORE_WEIGHTS) -> DataFrame:
    """Metrics rows with ``fund_score`` added (1 dp, NULL if any rank is NULL)."""
    specs = [(name, asc) for name, _, asc in weights]
    ranks = percentile_ranks(metrics, "amfi_code", specs)
    score: Column | None = None
    for name, weight, _ in weights:
        term = F.lit(weight) * F.col(f"{name}_rank")
        score = term if score is None else score + term
    out = metrics.join(ranks, "amfi_code", "left")
    return out.withColumn("fund_score", round_half_even(F.lit(100.0) * score, 1)).drop(
        *[f"{name}_rank" for name, _, _ in weights]
    )


def fund_scorecard(metrics: DataFrame, weights=SCORE_WEIGHTS) -> DataFrame:
    """Composite 0-100 score from percentile ranks of the rounded metrics, best first."""
    return (
        scored_metrics(metrics, weights)
        .select(*SCORECARD_COLUMNS)
        .orderBy(F.col("fund_score").desc_nulls_last(), F.col("amfi_code").asc())
    )


def var_cvar_report(
    nav: DataFrame, *, confidence: float = VAR_CONFIDENCE, min_returns: int = MIN_VAR_RETURNS,
    trading_days: int = TRADING_DAYS,
) -> DataFrame:
    """Historical daily VaR and CVaR per fund (3 dp), with an annualised VaR."""
    w = Window.partitionBy("amfi_code").orderBy("date")
    whole = Window.partitionBy("amfi_code")
    ret = safe_div(F.col("nav"), F.lag("nav").over(w)) - 1
    rows = nav.select("amfi_code", "date", ret.alias("r")).withColumn(
        "var", F.percentile("r", F.lit(1.0 - confidence)).over(whole)
    )
    agg = (
        rows.groupBy("amfi_code")
        .agg(
            F.count("r").alias("k"),
            F.first("var").alias("var"),
            F.avg(F.when(F.col("r") <= F.col("var"), F.col("r"))).alias("cvar"),
        )
        .where(F.col("k") >= min_returns)
    )
    return agg.select(
        "amfi_code",
        round_half_even(F.col("var") * 100, 3).alias("var_95_daily_pct"),
        round_half_even(F.col("cvar") * 100, 3).alias("cvar_95_daily_pct"),
        round_half_even(F.col("var") * 100 * math.sqrt(trading_days), 3).alias("var_95_annualised_pct"),
    ).orderBy("var_95_daily_pct", "amfi_code")


def rolling_sharpe(
    nav: DataFrame, *, window: int = ROLLING_WINDOW, risk_free: float = RISK_FREE_RATE,
    trading_days: int = TRADING_DAYS,
) -> DataFrame:
    """Annualised Sharpe of daily excess returns over the last ``window`` rows.

    A row is output only when its window holds ``window`` non-null returns.
    """
    w = Window.partitionBy("amfi_code").orderBy("date")
    frame = w.rowsBetween(-(window - 1), Window.currentRow)
    e = safe_div(F.col("nav"), F.lag("nav").over(w)) - 1 - risk_free / trading_days
    rows = nav.select("amfi_code", "date", e.alias("e"))
    stats = rows.select(
        "amfi_code",
        "date",
        F.count("e").over(frame).alias("k"),
        (safe_div(F.avg("e").over(frame), F.stddev_samp("e").over(frame)) * math.sqrt(trading_days)).alias(
            "rolling_sharpe"
        ),
    )
    return stats.where(F.col("k") == window).select("amfi_code", "date", "rolling_sharpe")


def _top(df: DataFrame, column: str, n: int, ascending: bool, cols: Sequence[str]) -> DataFrame:
    order = F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()
    return df.orderBy(order, F.col("amfi_code").asc()).limit(n).select(*cols)


def top_computed_sharpe(metrics: DataFrame, n: int = 15) -> DataFrame:
    """Highest computed Sharpe ratios, NULLs last, ties by fund code."""
    return _top(metrics, "sharpe_ratio", n, False, ["amfi_code", "scheme_name", "category", "sharpe_ratio"])


def alpha_beta_points(metrics: DataFrame) -> DataFrame:
    """Funds with both alpha and beta, for a risk map."""
    return metrics.where(F.col("alpha").isNotNull() & F.col("beta").isNotNull()).select(
        "amfi_code", "beta", "alpha", "category"
    )


def worst_drawdowns(metrics: DataFrame, n: int = 10) -> DataFrame:
    """Deepest (most negative) computed drawdowns, NULLs last, ties by fund code."""
    return _top(metrics, "max_drawdown_pct", n, True, ["amfi_code", "scheme_name", "max_drawdown_pct"])


def riskiest_by_var(metrics: DataFrame, n: int = 10) -> DataFrame:
    """Most negative computed daily VaR values with CVaR, NULLs last, ties by fund code."""
    return _top(
        metrics, "var_95_daily_pct", n, True, ["amfi_code", "scheme_name", "var_95_daily_pct", "cvar_95_daily_pct"]
    )


def cagr_box_by_category(metrics: DataFrame) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier count per category."""
    vals = metrics.where(F.col("cagr_pct").isNotNull() & F.col("category").isNotNull()).select(
        "category", F.col("cagr_pct").alias("v")
    )
    q = vals.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("qs"),
    )
    q = q.select(
        "category",
        "n",
        F.col("qs")[0].alias("q1"),
        F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"),
    ).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    joined = vals.join(q, "category")
    whiskers = joined.groupBy("category").agg(
        F.min(F.when(F.col("v") >= lo_fence, F.col("v"))).alias("whisker_low"),
        F.max(F.when(F.col("v") <= hi_fence, F.col("v"))).alias("whisker_high"),
    )
    with_w = vals.join(whiskers, "category")
    outliers = with_w.groupBy("category").agg(
        F.count(F.when((F.col("v") < F.col("whisker_low")) | (F.col("v") > F.col("whisker_high")), 1)).alias(
            "outliers"
        )
    )
    return (
        q.join(whiskers, "category")
        .join(outliers, "category")
        .select("category", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
    )


def growth_of_100(
    scorecard: DataFrame, nav: DataFrame, bench: DataFrame, n: int = 5,
    index_name: str = GROWTH_BENCHMARK, index_label: str = GROWTH_BENCHMARK_LABEL,
) -> DataFrame:
    """Growth of 100 for the top ``n`` scored funds and one index, each rebased at its first row."""
    top = (
        scorecard.orderBy(F.col("fund_score").desc_nulls_last(), F.col("amfi_code").asc())
        .limit(n)
        .select("amfi_code", F.substring("scheme_name", 1, 35).alias("label"))
    )
    w = Window.partitionBy("amfi_code").orderBy("date")
    first_nav = F.first("nav").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    funds = nav.join(F.broadcast(top), "amfi_code").select(
        "label", "amfi_code", "date", (F.col("nav") / first_nav * 100).alias("value")
    )
    wi = Window.partitionBy("index_name").orderBy("date")
    first_close = F.first("close_value").over(wi.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    index = bench.where((F.col("index_name") == index_name) & F.col("date").isNotNull()).select(
        F.lit(index_label).alias("label"),
        F.lit(None).cast("bigint").alias("amfi_code"),
        "date",
        (F.col("close_value") / first_close * 100).alias("value"),
    )
    return funds.unionByName(index)


def reconcile_metrics(metrics: DataFrame, perf: DataFrame) -> DataFrame:
    """Computed metrics beside the supplied ones, one row per matching pair."""
    m = metrics.alias("m")
    p = perf.alias("p")
    return m.join(p, F.col("m.amfi_code") == F.col("p.amfi_code")).select(
        F.col("m.amfi_code").alias("amfi_code"),
        F.col("m.scheme_name").alias("scheme_name"),
        F.col("m.sharpe_ratio").alias("sharpe_computed"),
        F.col("p.sharpe_ratio").alias("sharpe_given"),
        F.col("m.beta").alias("beta_computed"),
        F.col("p.beta").alias("beta_given"),
        F.col("m.alpha").alias("alpha_computed"),
        F.col("p.alpha").alias("alpha_given"),
        F.col("m.max_drawdown_pct").alias("max_drawdown_computed"),
        F.col("p.max_drawdown_pct").alias("max_drawdown_given"),
        F.col("m.cagr_pct").alias("cagr_pct"),
        F.col("p.return_3yr_pct").alias("return_3yr_pct"),
    )


def performance_summary(scored: DataFrame) -> DataFrame:
    """One row: fund count, mean metrics (2 dp) and the best-scored fund."""
    best = F.max_by(
        F.struct("scheme_name", "fund_score"),
        F.when(F.col("fund_score").isNotNull(), F.struct(F.col("fund_score"), -F.col("amfi_code"))),
    )
    row = scored.agg(
        F.count(F.lit(1)).alias("funds_analysed"),
        round_half_even(F.avg("cagr_pct"), 2).alias("avg_cagr_pct"),
        round_half_even(F.avg("sharpe_ratio"), 2).alias("avg_sharpe_ratio"),
        round_half_even(F.avg("sortino_ratio"), 2).alias("avg_sortino_ratio"),
        round_half_even(F.avg("max_drawdown_pct"), 2).alias("avg_max_drawdown_pct"),
        best.alias("best"),
    )
    return row.select(
        "funds_analysed",
        "avg_cagr_pct",
        "avg_sharpe_ratio",
        "avg_sortino_ratio",
        "avg_max_drawdown_pct",
        F.col("best.scheme_name").alias("best_scheme_name"),
        F.col("best.fund_score").alias("best_fund_score"),
    )


def category_risk_return(metrics: DataFrame) -> DataFrame:
    """Mean computed metrics per (category, sub-category); NULLs form their own groups."""
    return metrics.groupBy("category", "sub_category").agg(
        F.count(F.lit(1)).alias("funds"),
        F.avg("cagr_pct").alias("avg_cagr_pct"),
        F.avg("sharpe_ratio").alias("avg_sharpe_ratio"),
        F.avg("std_dev_ann_pct").alias("avg_std_dev_ann_pct"),
        F.avg("max_drawdown_pct").alias("avg_max_drawdown_pct"),
        F.avg("expense_ratio_pct").alias("avg_expense_ratio_pct"),
    )


def fund_risk_profile(scorecard: DataFrame, var_report: DataFrame, hhi: DataFrame) -> DataFrame:
    """Scorecard rows left-joined to their VaR/CVaR and sector HHI (one row per scored fund)."""
    return (
        scorecard.select("amfi_code", "scheme_name", "fund_score")
        .join(var_report, "amfi_code", "left")
        .join(hhi, "amfi_code", "left")
        .select(
            "amfi_code",
            "scheme_name",
            "fund_score",
            "var_95_daily_pct",
            "cvar_95_daily_pct",
            "var_95_annualised_pct",
            "hhi",
            "concentration",
        )
    )


def benchmark_tracking_error(
    master: DataFrame, nav: DataFrame, bench_returns: DataFrame, *, trading_days: int = TRADING_DAYS,
    min_pairs: int = MIN_REGRESSION_PAIRS,
) -> DataFrame:
    """Annualised tracking error per fund: sample sd of (fund - benchmark) daily percent returns x sqrt(days).

    Uses the same fund-to-index map and padded index returns as alpha and
    beta, over dates where both returns exist; NULL under ``min_pairs`` pairs.
    """
    s = _fund_series(master, nav, bench_returns, VAR_CONFIDENCE)
    diff = F.col("p") - F.col("bench_pct")
    agg = s.groupBy("amfi_code").agg(F.count(diff).alias("pairs"), F.stddev_samp(diff).alias("sd"))
    fmap = fund_benchmark_map(master).select("amfi_code", "benchmark_used")
    return agg.join(fmap, "amfi_code").select(
        "amfi_code",
        "benchmark_used",
        "pairs",
        F.when(F.col("pairs") >= min_pairs, F.col("sd") * math.sqrt(trading_days)).alias("tracking_error_ann_pct"),
    )


def trailing_returns(nav: DataFrame, master: DataFrame, indices: DataFrame, years: Sequence[int] = (1, 3, 5)) -> DataFrame:
    """Annualised returns to each fund's latest NAV over the last years, and its index's over three.

    A period starts at the latest row on or before the same day ``n`` years
    earlier.  Funds are reduced to one row with a maximum per period, so no
    fund's series is sorted.
    """
    def at(day, value):
        return F.max_by(value, F.when(F.col("date") <= day, F.col("date")))

    def growth(end, start, n):
        return round_half_even((F.pow(safe_div(end, start), F.lit(1.0 / n)) - 1) * 100, 2)

    rows = nav.where(F.col("nav").isNotNull())
    latest = rows.groupBy("amfi_code").agg(F.max("date").alias("as_of_date"), F.max_by("nav", "date").alias("now"))
    starts = [at(F.add_months("as_of_date", -12 * n), F.col("nav")).alias(f"nav{n}") for n in years]
    funds = rows.join(latest, "amfi_code").groupBy("amfi_code", "as_of_date", "now").agg(*starts)
    funds = funds.join(fund_benchmark_map(master).select("amfi_code", "benchmark_used"), "amfi_code")
    # One pair of closes per index and end date, of which there are few.
    ends = funds.select("benchmark_used", "as_of_date").distinct()
    closes = (
        ends.join(indices.withColumnRenamed("index_name", "benchmark_used"), "benchmark_used")
        .groupBy("benchmark_used", "as_of_date")
        .agg(
            at(F.col("as_of_date"), F.col("close_value")).alias("close_now"),
            at(F.add_months("as_of_date", -36), F.col("close_value")).alias("close_then"),
        )
    )
    return funds.join(closes, ["benchmark_used", "as_of_date"], "left").select(
        "amfi_code",
        "as_of_date",
        *[growth(F.col("now"), F.col(f"nav{n}"), n).alias(f"return_{n}yr_pct") for n in years],
        "benchmark_used",
        growth(F.col("close_now"), F.col("close_then"), 3).alias("benchmark_3yr_pct"),
    )
