"""Fixed schemas of the raw feeds and the cleaned tables.

Raw schemas describe the feeds as they land (before cleaning).  Cleaned
schemas describe what each cleaner returns; the warehouse tables use the same
columns with the date columns renamed.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

RAW_DDL = {
    "fund_master": (
        "amfi_code BIGINT, fund_house STRING, scheme_name STRING, category STRING, "
        "sub_category STRING, plan STRING, launch_date STRING, benchmark STRING, "
        "expense_ratio_pct DOUBLE, exit_load_pct DOUBLE, min_sip_amount DOUBLE, "
        "min_lumpsum_amount DOUBLE, fund_manager STRING, risk_category STRING, "
        "sebi_category_code STRING, line_no BIGINT"
    ),
    "nav_history": "amfi_code BIGINT, date DATE, nav DOUBLE, line_no BIGINT",
    "investor_transactions": (
        "investor_id STRING, transaction_date DATE, amfi_code BIGINT, "
        "transaction_type STRING, amount_inr DOUBLE, state STRING, city STRING, "
        "city_tier STRING, age_group STRING, gender STRING, annual_income_lakh DOUBLE, "
        "payment_mode STRING, kyc_status STRING"
    ),
    "portfolio_holdings": (
        "amfi_code BIGINT, stock_symbol STRING, stock_name STRING, sector STRING, "
        "weight_pct DOUBLE, market_value_cr DOUBLE, current_price_inr DOUBLE, "
        "portfolio_date DATE"
    ),
    "scheme_performance": (
        "amfi_code BIGINT, scheme_name STRING, fund_house STRING, category STRING, "
        "plan STRING, return_1yr_pct STRING, return_3yr_pct STRING, "
        "return_5yr_pct STRING, benchmark_3yr_pct STRING, alpha STRING, beta STRING, "
        "sharpe_ratio STRING, sortino_ratio STRING, std_dev_ann_pct STRING, "
        "max_drawdown_pct STRING, expense_ratio_pct STRING, aum_crore DOUBLE, "
        "morningstar_rating INT, risk_grade STRING"
    ),
    "benchmark_indices": "date DATE, index_name STRING, close_value DOUBLE, line_no BIGINT",
    "aum_by_fund_house": (
        "date DATE, fund_house STRING, aum_lakh_crore DOUBLE, aum_crore DOUBLE, "
        "num_schemes INT, line_no BIGINT"
    ),
    "monthly_sip_inflows": (
        "month STRING, sip_inflow_crore DOUBLE, active_sip_accounts_crore DOUBLE, "
        "new_sip_accounts_lakh DOUBLE, sip_aum_lakh_crore DOUBLE, yoy_growth_pct DOUBLE"
    ),
    "category_inflows": "month STRING, category STRING, net_inflow_crore DOUBLE",
    "industry_folio_count": (
        "month STRING, total_folios_crore DOUBLE, equity_folios_crore DOUBLE, "
        "debt_folios_crore DOUBLE, hybrid_folios_crore DOUBLE, others_folios_crore DOUBLE"
    ),
}

# The eleven performance metrics delivered as text.
PERFORMANCE_TEXT_METRICS = (
    "return_1yr_pct",
    "return_3yr_pct",
    "return_5yr_pct",
    "benchmark_3yr_pct",
    "alpha",
    "beta",
    "sharpe_ratio",
    "sortino_ratio",
    "std_dev_ann_pct",
    "max_drawdown_pct",
    "expense_ratio_pct",
)

CLEAN_DDL = {
    "fund_master": (
        "amfi_code BIGINT, fund_house STRING, scheme_name STRING, category STRING, "
        "sub_category STRING, plan STRING, launch_date DATE, benchmark STRING, "
        "expense_ratio_pct DOUBLE, exit_load_pct DOUBLE, min_sip_amount DOUBLE, "
        "min_lumpsum_amount DOUBLE, fund_manager STRING, risk_category STRING, "
        "sebi_category_code STRING"
    ),
    "nav_history": "amfi_code BIGINT, date DATE, nav DOUBLE, daily_return_pct DOUBLE",
    "aum_by_fund_house": (
        "date DATE, fund_house STRING, aum_lakh_crore DOUBLE, aum_crore DOUBLE, "
        "num_schemes INT"
    ),
    "monthly_sip_inflows": RAW_DDL["monthly_sip_inflows"],
    "category_inflows": RAW_DDL["category_inflows"],
    "industry_folio_count": RAW_DDL["industry_folio_count"],
    "scheme_performance": (
        "amfi_code BIGINT, scheme_name STRING, fund_house STRING, category STRING, "
        "plan STRING, return_1yr_pct DOUBLE, return_3yr_pct DOUBLE, "
        "return_5yr_pct DOUBLE, benchmark_3yr_pct DOUBLE, alpha DOUBLE, beta DOUBLE, "
        "sharpe_ratio DOUBLE, sortino_ratio DOUBLE, std_dev_ann_pct DOUBLE, "
        "max_drawdown_pct DOUBLE, aum_crore DOUBLE, expense_ratio_pct DOUBLE, "
        "morningstar_rating INT, risk_grade STRING"
    ),
    "investor_transactions": RAW_DDL["investor_transactions"],
    "portfolio_holdings": RAW_DDL["portfolio_holdings"],
    "benchmark_indices": "date DATE, index_name STRING, close_value DOUBLE",
}

# Table order used by the cleaning job and the profiles.
TABLE_NAMES = (
    "fund_master",
    "nav_history",
    "aum_by_fund_house",
    "monthly_sip_inflows",
    "category_inflows",
    "industry_folio_count",
    "scheme_performance",
    "investor_transactions",
    "portfolio_holdings",
    "benchmark_indices",
)

# Cleaned table -> (warehouse table, {old column: new column}).
WAREHOUSE_TABLES = {
    "fund_master": ("dim_fund", {}),
    "nav_history": ("fact_nav", {"date": "nav_date"}),
    "investor_transactions": ("fact_transactions", {}),
    "scheme_performance": ("fact_performance", {}),
    "aum_by_fund_house": ("fact_aum", {"date": "aum_date"}),
    "monthly_sip_inflows": ("fact_sip_industry", {}),
    "category_inflows": ("fact_category_inflows", {}),
    "industry_folio_count": ("fact_folio_count", {}),
    "portfolio_holdings": ("fact_portfolio", {}),
    "benchmark_indices": ("fact_benchmark", {"date": "bench_date"}),
}


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[name])


def clean_schema(name: str) -> StructType:
    return StructType.fromDDL(CLEAN_DDL[name])


def column_names(ddl: str) -> list[str]:
    """Column names of a flat ``name TYPE, ...`` schema string (no Spark needed)."""
    return [part.split()[0] for part in ddl.split(",") if part.strip()]
