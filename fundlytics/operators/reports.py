"""Business reports over the cleaned tables (top-k lists and grouped totals).

Top-k reports sort globally with ``orderBy(...).limit(n)``, which Spark plans
as a per-partition top-k followed by a merge of ``n`` rows per partition
(``TakeOrderedAndProject``), so no full sort of the input happens.  Grouped
totals aggregate partially before their shuffle.  Ties are broken by the
row's key so every report is deterministic.  SQL rounding (halves away from
zero) is used here; NULL group keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlytics.functions import nan_to_null, round_half_up, safe_div

CRORE = 1e7


def top_funds_by_aum(perf: DataFrame, n: int = 5) -> DataFrame:
    """Largest supplied AUM rows, NULLs last, ties by fund code."""
    return (
        perf.orderBy(F.col("aum_crore").desc_nulls_last(), F.col("amfi_code").asc())
        .limit(n)
        .select("amfi_code", "scheme_name", "fund_house", "aum_crore")
    )


def monthly_avg_nav(nav: DataFrame, amfi_code: int = 100000) -> DataFrame:
    """Average NAV per calendar month for one fund (2 dp)."""
    return (
        nav.where(F.col("amfi_code") == F.lit(amfi_code))
        .groupBy(F.date_format("date", "yyyy-MM").alias("month"))
        .agg(round_half_up(F.avg("nav"), 2).alias("avg_nav"))
        .orderBy("month")
    )


def recent_sip_growth(sip: DataFrame, n: int = 12) -> DataFrame:
    """Latest months that have a growth figure."""
    return (
        sip.where(F.col("yoy_growth_pct").isNotNull())
        .orderBy(F.col("month").desc())
        .limit(n)
        .select("month", "sip_inflow_crore", "yoy_growth_pct")
    )


def transactions_by_state(tx: DataFrame) -> DataFrame:
    """Total value in crore and count per state as stored (NULL is its own group)."""
    return (
        tx.groupBy("state")
        .agg(
            round_half_up(F.sum("amount_inr") / CRORE, 2).alias("total_amount_crore"),
            F.count(F.lit(1)).alias("num_transactions"),
        )
        .orderBy(F.col("total_amount_crore").desc(), F.col("state").asc_nulls_first())
    )


def low_expense_funds(master: DataFrame, below: float = 1.0) -> DataFrame:
    """Master rows with an expense ratio strictly below ``below``, cheapest first."""
    return (
        master.where(F.col("expense_ratio_pct") < below)
        .orderBy("expense_ratio_pct", "amfi_code")
        .select("amfi_code", "scheme_name", "fund_house", "expense_ratio_pct")
    )


def top_funds_by_sharpe(perf: DataFrame, n: int = 5) -> DataFrame:
    """Highest supplied Sharpe ratios, ties by fund code then three-year return."""
    return (
        perf.orderBy(
            F.col("sharpe_ratio").desc_nulls_last(),
            F.col("amfi_code").asc(),
            F.col("return_3yr_pct").desc_nulls_last(),
        )
        .limit(n)
        .select("amfi_code", "scheme_name", "fund_house", "sharpe_ratio", "return_3yr_pct")
    )


def transaction_type_split(tx: DataFrame) -> DataFrame:
    """Count and total value in crore per transaction type."""
    return tx.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        round_half_up(F.sum("amount_inr") / CRORE, 2).alias("total_amount_crore"),
    )


def avg_sip_by_age_group(tx: DataFrame) -> DataFrame:
    """Average SIP amount and SIP count per age group as stored."""
    return (
        tx.where(F.col("transaction_type") == "SIP")
        .groupBy("age_group")
        .agg(
            round_half_up(F.avg("amount_inr"), 0).alias("avg_sip_amount_inr"),
            F.count(F.lit(1)).alias("num_sips"),
        )
        .orderBy(F.col("avg_sip_amount_inr").desc(), F.col("age_group").asc_nulls_first())
    )


def top_fund_houses_latest_aum(aum: DataFrame, n: int = 3) -> DataFrame:
    """Largest houses on the table-wide latest date (an uncorrelated scalar subquery)."""
    latest = aum.agg(F.max("date")).scalar()
    return (
        aum.where(F.col("date") == latest)
        .orderBy(F.col("aum_lakh_crore").desc_nulls_last(), F.col("fund_house").asc())
        .limit(n)
        .select("fund_house", F.col("date").alias("aum_date"), "aum_lakh_crore")
    )


def sector_exposure(holdings: DataFrame) -> DataFrame:
    """Total weight and distinct holding funds per sector as stored."""
    return (
        holdings.groupBy("sector")
        .agg(
            round_half_up(F.sum("weight_pct"), 2).alias("total_weight_pct"),
            F.count_distinct("amfi_code").alias("num_funds_holding"),
        )
        .orderBy(F.col("total_weight_pct").desc(), F.col("sector").asc_nulls_first())
    )


def fund_house_market_share(aum: DataFrame) -> DataFrame:
    """Each fund house's share of all houses' AUM per reported date, and its change.

    The change is against the latest earlier date on which any house reports;
    a house that did not report then has none.  Rows without a date or a house
    are kept and form their own groups.
    """
    value = nan_to_null("aum_crore")
    totals = aum.groupBy("date").agg(F.sum(value).alias("total"))
    dates = totals.select(F.col("date").alias("_on"), F.lag("date").over(Window.orderBy("date")).alias("earlier"), "total")
    shares = aum.join(dates, F.col("date").eqNullSafe(F.col("_on"))).select(
        "date", "fund_house", "aum_crore", "earlier", safe_div(value * 100.0, F.col("total")).alias("share_pct")
    )
    before = shares.where("date IS NOT NULL").select(
        F.col("date").alias("_date"), F.col("fund_house").alias("_house"), F.col("share_pct").alias("share_before")
    )
    same_house = (F.col("earlier") == F.col("_date")) & F.col("fund_house").eqNullSafe(F.col("_house"))
    return shares.join(before, same_house, "left").select(
        "date",
        "fund_house",
        "aum_crore",
        "share_pct",
        (F.col("share_pct") - F.col("share_before")).alias("share_change_pct_points"),
    )
