"""Cleaning operators: generic steps and the ten table cleaners.

Design notes for large inputs:

* Keep-first deduplication is an aggregation (``min_by`` over the file-order
  column), not a window, so repeated copies of one key collapse in the
  map-side partial aggregate before anything is shuffled.  A hot key with a
  third of all rows costs one partial-aggregate slot per task, not one task.
* Fund-key filters are left-semi joins against the cleaned master; the
  master side is broadcast only after its row count is checked.
* The business-day fill runs per fund, and a fund's series is bounded by the
  calendar (one row per fund and date after deduplication), so a window
  partitioned by fund never holds more than the days in the span.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fundlytics.config import EXPENSE_RATIO_MAX, EXPENSE_RATIO_MIN
from fundlytics.functions import (
    is_weekday,
    nan_to_null,
    normalize_transaction_type,
    parse_decimal_text,
    parse_iso_date,
    safe_div,
    strip_ws,
)
from fundlytics.schemas import PERFORMANCE_TEXT_METRICS, column_names, CLEAN_DDL

# Whole rows that one task groups; it can then also sort them for writing without spilling.
ROWS_PER_TASK = 1_000_000
# With more than 200 partitions (spark.shuffle.sort.bypassMergeThreshold), a task that deals rows out first gathers
# and sorts all of them in memory.
PARTS_PER_SHUFFLE = 150


# --------------------------------------------------------------------------
# Generic steps
# --------------------------------------------------------------------------


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: str = "line_no") -> DataFrame:
    """One row per key: the row with the lowest ``order`` value.

    Each other column is taken with ``min_by`` against the order column, an
    aggregate Spark combines partially before the shuffle.  Fixed-width
    columns keep the hash-based aggregate; rows that tie on the order value
    must be copies of each other (file-order numbers are unique per row).
    """
    keys = list(keys)
    firsts = [
        (F.min(order) if c == order else F.min_by(c, F.col(order))).alias(c) for c in df.columns if c not in keys
    ]
    return df.groupBy(*keys).agg(*firsts).select(*df.columns)


def group_whole_rows(df: DataFrame, rows: int, group: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``group`` applied to ``df`` with equal rows brought together; ``rows`` is about how many there are.

    Grouping whole rows keeps nearly all of them in memory, so they are dealt
    out first and each task groups no more than its share.  Rows that need more
    partitions than one shuffle should have are dealt out in several passes.
    """
    # Grouping treats 0.0 and -0.0 as equal, which a hash of them does not.
    keys = [f.name for f in df.schema if not isinstance(f.dataType, (DoubleType, FloatType))]
    parts = -(-rows // ROWS_PER_TASK)
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return group(df.repartition(*keys))
    passes = -(-parts // PARTS_PER_SHUFFLE)
    turn = F.pmod(F.xxhash64(*keys), F.lit(passes))
    shares = [df.where(turn == i) for i in range(passes)] if passes > 1 else [df]
    # Passes of equal size would be united partition by partition, so that a task would get a share of each.
    sizes = [-(-parts // passes) + i for i in range(passes)]
    return reduce(DataFrame.unionAll, [group(share.repartition(n, *keys)) for share, n in zip(shares, sizes)])


def dedup_exact(df: DataFrame, rows: int) -> DataFrame:
    """Drop rows equal in every column (NULL equals NULL); ``rows`` is about how many there are."""
    return group_whole_rows(df, rows, DataFrame.distinct)


def filter_positive(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose value is > 0; NULL and NaN are dropped."""
    return df.where(nan_to_null(column) > 0)


def known_codes(master: DataFrame, key: str = "amfi_code") -> DataFrame:
    return master.select(key).where(F.col(key).isNotNull())


def filter_known_keys(df: DataFrame, master: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Keep rows whose key is in the cleaned master (NULL keys are dropped)."""
    return df.join(known_codes(master, key), key, "left_semi")


def check_unique_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur more than once, with their counts (empty when unique)."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def flag_out_of_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value is below ``lo`` or above ``hi``; NULL is never flagged."""
    c = F.col(column)
    return df.where((c < lo) | (c > hi))


def fill_business_days(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Per key, one row for each Monday-Friday date from its first to last date.

    Input has one row per (key, date).  Weekend rows set the bounds but give no
    value.  Each output date takes the value of the latest weekday input row on
    or before it (NULL if none).

    Every input row expands to the weekdays up to the day before the key's next
    input date, carrying the forward-filled value, so the fill needs one window
    pass and no join with a calendar table.
    """
    w = Window.partitionBy(key).orderBy(date)
    carried = F.last(F.when(is_weekday(date), F.col(value)), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    nxt = F.lead(date).over(w)
    segments = df.select(
        key,
        F.col(date).alias("_start"),
        F.coalesce(F.date_sub(nxt, 1), F.col(date)).alias("_end"),
        carried.alias(value),
    )
    return (
        segments.select(key, F.explode(F.sequence("_start", "_end")).alias(date), value)
        .where(is_weekday(date))
        .select(key, date, value)
    )


def percent_change(value: str, w: Window) -> Column:
    """(value / previous row's value - 1) * 100; NULL on the first row or a NULL side."""
    return (safe_div(F.col(value), F.lag(value).over(w)) - 1) * 100


def daily_returns(df: DataFrame, key: str, date: str, value: str, out: str = "daily_return_pct") -> DataFrame:
    """Add the percent change of ``value`` against the key's previous row."""
    w = Window.partitionBy(key).orderBy(date)
    return df.withColumn(out, percent_change(value, w))


# --------------------------------------------------------------------------
# Table cleaners
# --------------------------------------------------------------------------


def clean_fund_master(raw: DataFrame) -> DataFrame:
    """One row per fund code (lowest line_no), names trimmed, launch date parsed."""
    first = dedup_keep_first(raw.where(F.col("amfi_code").isNotNull()), ["amfi_code"], "line_no")
    return first.select(
        "amfi_code",
        strip_ws("fund_house").alias("fund_house"),
        strip_ws("scheme_name").alias("scheme_name"),
        "category",
        "sub_category",
        "plan",
        parse_iso_date("launch_date").alias("launch_date"),
        "benchmark",
        "expense_ratio_pct",
        "exit_load_pct",
        "min_sip_amount",
        "min_lumpsum_amount",
        "fund_manager",
        "risk_category",
        "sebi_category_code",
    )


def clean_nav_history(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Known funds, first copy per day, positive NAV, weekday fill, daily return.

    The order matters: a bad first copy of a day removes that day, which the
    fill then carries over from the previous good day.
    """
    filled = fill_business_days(surviving_nav_rows(raw, master), "amfi_code", "date", "nav")
    return daily_returns(filled, "amfi_code", "date", "nav")


def surviving_nav_rows(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Raw NAV rows that survive cleaning: known fund, dated, first copy, positive NAV."""
    known = filter_known_keys(raw.where(F.col("date").isNotNull()), master)
    typed = known.select("amfi_code", "date", nav_to_null_col("nav"), "line_no")
    first = dedup_keep_first(typed, ["amfi_code", "date"], "line_no")
    return first.where(F.col("nav") > 0).select("amfi_code", "date", "nav")


def nav_to_null_col(name: str) -> Column:
    return nan_to_null(name).alias(name)


def clean_aum_by_fund_house(raw: DataFrame) -> DataFrame:
    """Trim house names, then keep the first row per (date, house)."""
    trimmed = raw.withColumn("fund_house", strip_ws("fund_house"))
    first = dedup_keep_first(trimmed, ["date", "fund_house"], "line_no")
    return first.select(*column_names(CLEAN_DDL["aum_by_fund_house"]))


def clean_monthly_sip_inflows(raw: DataFrame) -> DataFrame:
    """Pass-through with growth typed as a number; its NULLs are kept."""
    return raw.select(*column_names(CLEAN_DDL["monthly_sip_inflows"]))


def null_growth_count(sip: DataFrame) -> DataFrame:
    """Side output of the SIP cleaner: rows with a missing growth figure."""
    return sip.agg(F.count_if(F.col("yoy_growth_pct").isNull()).alias("null_yoy_growth_pct"))


def clean_category_inflows(raw: DataFrame) -> DataFrame:
    """Trim category labels; every row is kept."""
    return raw.select("month", strip_ws("category").alias("category"), "net_inflow_crore")


def clean_industry_folio_count(raw: DataFrame) -> DataFrame:
    """Pass-through with fixed types."""
    return raw.select(*column_names(CLEAN_DDL["industry_folio_count"]))


def clean_scheme_performance(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Known funds only (no dedup); the eleven text metrics parsed to numbers."""
    known = filter_known_keys(raw, master)
    cols = []
    for name in column_names(CLEAN_DDL["scheme_performance"]):
        if name in PERFORMANCE_TEXT_METRICS:
            cols.append(parse_decimal_text(name).alias(name))
        else:
            cols.append(F.col(name))
    return known.select(*cols)


def expense_out_of_range(perf: DataFrame) -> DataFrame:
    """Performance rows whose expense ratio lies outside the valid range."""
    return flag_out_of_range(perf, "expense_ratio_pct", EXPENSE_RATIO_MIN, EXPENSE_RATIO_MAX).select(
        "amfi_code", "scheme_name", "expense_ratio_pct"
    )


def normalize_transactions(raw: DataFrame) -> DataFrame:
    return raw.withColumn("transaction_type", normalize_transaction_type("transaction_type"))


def clean_investor_transactions(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Normalise type text, drop non-positive amounts and unknown funds, drop exact repeats.

    Unknown kinds are kept.  Exact repeats are removed by an aggregation over
    all columns, after the rows are dealt out by them.
    """
    typed = normalize_transactions(raw)
    positive = filter_positive(typed, "amount_inr")
    known = filter_known_keys(positive, master)
    return dedup_exact(known, raw.count()).select(*column_names(CLEAN_DDL["investor_transactions"]))


def clean_portfolio_holdings(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Known funds, trimmed upper-case symbols, positive weights; no dedup."""
    known = filter_known_keys(raw, master)
    symbols = known.withColumn("stock_symbol", F.upper(strip_ws("stock_symbol")))
    return filter_positive(symbols, "weight_pct").select(*column_names(CLEAN_DDL["portfolio_holdings"]))


def clean_benchmark_indices(raw: DataFrame) -> DataFrame:
    """First row per (index, date), then positive closes only; no calendar fill. Rows without a date stay."""
    first = dedup_keep_first(raw, ["index_name", "date"], "line_no")
    return filter_positive(first, "close_value").select("date", "index_name", "close_value")
