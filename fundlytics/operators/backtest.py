"""Does the fund score say anything about next year's return?"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlytics.functions import safe_div
from fundlytics.functions.lineage import cut_lineage
from fundlytics.operators import cleaning as C
from fundlytics.operators import metrics as M

GROUPS = 5


def scores_at(master: DataFrame, raw_nav: DataFrame, raw_bench: DataFrame, day: dt.date) -> DataFrame:
    """(amfi_code, fund_score) as the scorecard would have shown them on a past day.

    The raw feeds are cut off before they are cleaned, so nothing dated later has any effect.
    """
    until = F.col("date") <= F.lit(day)
    nav = C.clean_nav_history(raw_nav.where(until), master)
    bench = M.benchmark_daily_returns(C.clean_benchmark_indices(raw_bench.where(until)))
    metrics = cut_lineage(M.fund_metrics_report(master, nav, bench))
    return M.scored_metrics(metrics).where("fund_score IS NOT NULL").select("amfi_code", "fund_score")


def scorecard_backtest(master: DataFrame, raw_nav: DataFrame, raw_bench: DataFrame) -> DataFrame:
    """Each past year end's scores beside the next year's returns, for years whose next year is over.

    ``score_quintile`` 1 holds the best fifth of a year.  A fund that ends in
    the next year counts up to its last NAV; one without any NAV in it has no
    return.
    """
    year = F.year("date").alias("year")
    closing = cut_lineage(C.clean_nav_history(raw_nav, master).groupBy("amfi_code", year).agg(F.max_by("nav", "date").alias("nav")))
    years = sorted(r.year for r in closing.select("year").distinct().collect())
    scored = [
        scores_at(master, raw_nav, raw_bench, dt.date(y, 12, 31)).select(F.lit(y).alias("score_year"), "amfi_code", "fund_score")
        for y in years
        if years[-1] > y + 1
    ]
    empty = closing.sparkSession.createDataFrame([], "score_year int, amfi_code bigint, fund_score double")
    scores = reduce(DataFrame.unionByName, scored, empty)
    of_year = Window.partitionBy("score_year")
    position = F.row_number().over(of_year.orderBy(F.desc("fund_score"), "amfi_code"))
    ranked = scores.withColumn("score_quintile", F.ceil(GROUPS * position / F.count("*").over(of_year)).cast("int"))
    at = lambda offset, name: closing.select("amfi_code", (F.col("year") - offset).alias("score_year"), F.col("nav").alias(name))
    return (
        ranked.join(at(0, "a"), ["amfi_code", "score_year"], "left")
        .join(at(1, "b"), ["amfi_code", "score_year"], "left")
        .select("score_year", "amfi_code", "fund_score", "score_quintile", ((safe_div(F.col("b"), F.col("a")) - 1) * 100).alias("next_year_return_pct"))
    )


def returns_by_quintile(backtest: DataFrame) -> DataFrame:
    """Mean next-year return per score year and fifth of the scores."""
    return backtest.groupBy("score_year", "score_quintile").agg(
        F.count("*").alias("funds"), F.avg("next_year_return_pct").alias("mean_return_pct")
    )
