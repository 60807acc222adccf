"""Whole jobs: cleaning, warehouse load, metrics, advanced analytics, exploration.

Each job writes its tables (overwriting, so a rerun after a stop yields the
same tables) and returns a small DataFrame of (name, rows) read back from
what it wrote.  Jobs hand over through written tables, which also cuts the
lineage between stages.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlytics.config import EXPENSE_RATIO_MAX, EXPENSE_RATIO_MIN
from fundlytics.operators import cleaning as C
from fundlytics.operators import investors as I
from fundlytics.operators import metrics as M
from fundlytics.operators import portfolio as P
from fundlytics.operators import profiling as E
from fundlytics.operators import quality as Q
from fundlytics.plans.context import CleanedTables, FundData
from fundlytics.schemas import TABLE_NAMES, clean_schema
from fundlytics.sources import warehouse as W
from fundlytics.sources.csv import export_all
from fundlytics.sources.storage import count_rows, log, output_root, read_table, write_all, write_outputs, write_table
from fundlytics.sources.tables import table_path

# Sort keys of the cleaned tables inside their files.
CLEAN_SORT = {
    "fund_master": ["amfi_code"],
    "nav_history": ["amfi_code", "date"],
    "investor_transactions": ["amfi_code", "transaction_date"],
    "portfolio_holdings": ["amfi_code"],
    "scheme_performance": ["amfi_code"],
    "benchmark_indices": ["index_name", "date"],
}
# Feeds whose removed rows are kept, with what finds them.
REJECTS = {"investor_transactions": Q.rejected_transactions, "nav_history": Q.rejected_nav_rows}
# What the metrics and the advanced job read.
PERFORMANCE_TABLES = ("fund_master", "nav_history", "scheme_performance", "benchmark_indices")
ADVANCED_TABLES = ("fund_master", "nav_history", "scheme_performance", "investor_transactions", "portfolio_holdings")


def run_etl(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    *,
    tables: Sequence[str] = TABLE_NAMES,
    quarantine: bool = True,
    csv: bool = False,
) -> DataFrame:
    """Clean the raw tables, write them, and report their row counts.

    The master is cleaned and written first; the written master is then the
    known-fund set of every fund-linked table.  ``tables`` restricts the job to
    some tables (the master is always among them).  With ``quarantine``, the
    transactions and NAV rows that cleaning removes are written beside the
    cleaned tables, under ``rejected``; with ``csv``, each cleaned table is
    also exported as header CSV, under ``csv``.
    """
    names = [name for name in TABLE_NAMES if name == "fund_master" or name in tables]
    data = FundData(spark, raw_dir)
    master_path = table_path(out_dir, "fund_master")
    write_table(data.fund_master, master_path, CLEAN_SORT["fund_master"])
    master = read_table(spark, master_path, clean_schema("fund_master"))
    repeated = C.check_unique_key(master, ["amfi_code"]).count()
    if repeated:
        raise ValueError(f"cleaned fund master has {repeated} repeated amfi_code values")
    data.__dict__["fund_master"] = master

    if "monthly_sip_inflows" in names:
        sip_nulls = C.null_growth_count(data.monthly_sip_inflows).first()[0]
        log.info("monthly_sip_inflows: %d rows with null yoy_growth_pct", sip_nulls)
    if "scheme_performance" in names:
        out_of_range = C.expense_out_of_range(data.scheme_performance).count()
        if out_of_range:
            log.warning(
                "scheme_performance: %d expense ratios outside %.1f-%.1f", out_of_range, EXPENSE_RATIO_MIN, EXPENSE_RATIO_MAX
            )

    writes = {f"{name}.parquet": (data.cleaned(name), CLEAN_SORT.get(name)) for name in names if name != "fund_master"}
    if quarantine:
        for name, rejects in REJECTS.items():
            if name in names:
                writes[os.path.join("rejected", f"{name}.parquet")] = (rejects(data.raw(name), master), None)
    write_all(writes, out_dir)
    cleaned = {name: read_table(spark, table_path(out_dir, name), clean_schema(name)) for name in names}
    if csv:
        export_all(cleaned, os.path.join(out_dir, "csv"))
    result = count_rows(cleaned, "table_name")
    for row in result.collect():
        log.info("cleaned %s: %d rows", row.table_name, row.rows)
    return result


def performance_outputs(data: FundData, metrics: DataFrame) -> dict[str, DataFrame]:
    scored = M.scored_metrics(metrics)
    scorecard = M.fund_scorecard(metrics)
    return {
        "fund_scorecard": scorecard,
        "top_computed_sharpe": M.top_computed_sharpe(metrics),
        "alpha_beta_points": M.alpha_beta_points(metrics),
        "worst_drawdowns": M.worst_drawdowns(metrics),
        "cagr_box_by_category": M.cagr_box_by_category(metrics),
        "growth_of_100": M.growth_of_100(scorecard, data.nav_history, data.benchmark_indices),
        "riskiest_by_var": M.riskiest_by_var(metrics),
        "reconcile_metrics": M.reconcile_metrics(metrics, data.scheme_performance),
        "performance_summary": M.performance_summary(scored),
    }


def run_performance(spark: SparkSession, data: FundData, out_dir: str) -> DataFrame:
    """Metrics report and scorecard plus every chart and summary table, written under ``out_dir``.

    The metrics report is written first and read back, so the nine tables
    derived from it start from one small stored table.
    """
    path = os.path.join(out_dir, "fund_metrics_report")
    report = data.fund_metrics
    write_table(report, path)
    metrics = read_table(spark, path, report.schema)
    rest = write_outputs(spark, performance_outputs(data, metrics), out_dir, "output_name")
    head = metrics.groupBy().count().select(F.lit("fund_metrics_report").alias("output_name"), F.col("count").alias("rows"))
    return head.unionByName(rest)


def run_warehouse_load(
    spark: SparkSession, cleaned_dir: str, location: str, tables: Sequence[str] = TABLE_NAMES
) -> DataFrame:
    data = CleanedTables(spark, cleaned_dir)
    return W.load_warehouse(spark, {name: data.cleaned(name) for name in tables}, location)


class WarehouseTables(FundData):
    """Cleaned-table view of a loaded warehouse (warehouse names mapped back)."""

    def __init__(self, spark: SparkSession, location: str, tables: Sequence[str] = TABLE_NAMES):
        super().__init__(spark, location)
        stored = W.warehouse_tables(spark, location, tables)
        for name in tables:
            target, renames = W.WAREHOUSE_TABLES[name]
            df = stored[target]
            for old, new in renames.items():
                df = df.withColumnRenamed(new, old)
            self.__dict__[name] = df


def run_advanced(spark: SparkSession, location: str, out_dir: str, *, csv: bool = False) -> DataFrame:
    """Six analyses over the warehouse; fails before writing anything if a table they read is missing.

    With ``csv``, each report is also exported as header CSV, under ``csv``.
    """
    data = WarehouseTables(spark, location, ADVANCED_TABLES)
    tx = data.investor_transactions
    continuity_path = os.path.join(out_dir, "sip_continuity")
    outputs = {
        "var_cvar_report": M.var_cvar_report(data.nav_history),
        "rolling_sharpe": M.rolling_sharpe(data.nav_history),
        "investor_cohorts": I.investor_cohorts(tx),
        "sip_continuity": I.sip_continuity(tx),
        "recommend_funds": P.recommend_funds(data.fund_master, data.scheme_performance),
        "sector_hhi": P.sector_hhi(data.portfolio_holdings),
    }
    written = write_outputs(spark, outputs, out_dir, "output_name")
    continuity = read_table(spark, continuity_path, outputs["sip_continuity"].schema)
    rate = write_outputs(spark, {"sip_at_risk_rate": I.sip_at_risk_rate(continuity)}, out_dir, "output_name")
    pct = read_table(spark, os.path.join(out_dir, "sip_at_risk_rate")).first()
    if pct is not None:
        log.info("SIP investors at risk: %.1f%%", pct.at_risk_pct)
    if csv:
        names = [*outputs, "sip_at_risk_rate"]
        export_all({name: read_table(spark, os.path.join(out_dir, name)) for name in names}, os.path.join(out_dir, "csv"))
    return written.unionByName(rate)


def eda_outputs(data: FundData) -> dict[str, DataFrame]:
    tables = data.all_cleaned()
    perf = data.scheme_performance
    return {
        "table_shapes": E.table_shapes(tables),
        "null_counts": E.null_counts(tables),
        "duplicate_counts": E.duplicate_counts({name: E.possible_repeats(df) for name, df in tables.items()}),
        "numeric_summary": E.numeric_summary(tables),
        "categorical_summary": E.categorical_summary(tables),
        "value_counts": E.value_counts(data.fund_master, ["fund_house", "category", "sub_category", "risk_category"]),
        "expense_ratio_histogram": E.histogram(perf, "expense_ratio_pct", 15),
        "sharpe_histogram": E.histogram(perf, "sharpe_ratio", 20),
        "distribution_density": E.density_curve(perf, "expense_ratio_pct", 15).unionByName(
            E.density_curve(perf, "sharpe_ratio", 20)
        ),
        "top_five_year_returns": E.top_five_year_returns(perf),
        "risk_return_points": E.risk_return_points(perf),
        "average_nav_trend": E.average_nav_trend(data.nav_history),
        "monthly_sip_trend": E.monthly_sip_trend(data.monthly_sip_inflows),
        "category_net_inflows": E.category_net_inflows(data.category_inflows),
        "transaction_type_share": E.transaction_type_share(data.investor_transactions),
        "sector_allocation": P.sector_allocation(data.portfolio_holdings),
        "benchmark_pivot": E.benchmark_pivot(data.benchmark_indices),
        "performance_correlation_matrix": E.correlation_matrix(perf),
        "eda_summary": E.eda_summary(data.fund_master, perf),
    }


def run_eda(spark: SparkSession, data: FundData, out_dir: str) -> DataFrame:
    """Profile every cleaned table and write the exploratory summary tables."""
    return write_outputs(spark, eda_outputs(data), out_dir, "output_name")


def run_csv_export(spark: SparkSession, data: FundData, out_dir: str) -> DataFrame:
    """Write every cleaned table and six reports as header CSV, under ``csv``; rows per export.

    The reports are stored as tables first, so each is computed once for its
    export and its count.
    """
    reports = {
        "computed_performance_metrics": data.fund_metrics,
        "fund_scorecard": data.fund_scorecard,
        "var_cvar_report": M.var_cvar_report(data.nav_history),
        "cohort_analysis": I.investor_cohorts(data.investor_transactions),
        "sip_continuity": I.sip_continuity(data.investor_transactions),
        "sector_hhi": P.sector_hhi(data.portfolio_holdings),
    }
    write_all({name: (df, None) for name, df in reports.items()}, out_dir)
    exports = {f"clean_{name}": df for name, df in data.all_cleaned().items()}
    exports |= {name: read_table(spark, os.path.join(out_dir, name), df.schema) for name, df in reports.items()}
    export_all(exports, os.path.join(out_dir, "csv"))
    return count_rows(exports, "export_name")


# --------------------------------------------------------------------------
# Queries over a folder of raw feeds (outputs go under the shared output root)
# --------------------------------------------------------------------------


def _job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A job's output folder, named for the whole input path, so that no two inputs share one."""
    full = os.path.normpath(data_dir)
    tag = f"{os.path.basename(full) or 'data'}-{hashlib.sha256(full.encode()).hexdigest()[:12]}"
    return os.path.join(output_root(spark), tag, job)


def etl_run_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the ten raw tables and write them; one row per cleaned table with its row count."""
    return run_etl(spark, data_dir, _job_dir(spark, data_dir, "cleaned"))


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, then fully refresh the ten warehouse tables; rows loaded per table."""
    location = _job_dir(spark, data_dir, "warehouse")
    return run_warehouse_load(spark, _cleaned(spark, data_dir, "warehouse-load"), location)


DEFAULT_WAREHOUSE_QUERY = """
SELECT f.category,
       COUNT(DISTINCT f.amfi_code) AS funds,
       COUNT(*) AS nav_rows,
       AVG(n.daily_return_pct) AS avg_daily_return_pct
FROM fact_nav n
JOIN dim_fund f ON n.amfi_code = f.amfi_code
GROUP BY f.category
ORDER BY f.category
"""


def warehouse_sql(spark: SparkSession, data_dir: str, query: str = DEFAULT_WAREHOUSE_QUERY) -> DataFrame:
    """Run SQL over the star schema built from the raw folder (cleaned lazily, not stored)."""
    tables = W.cleaned_as_warehouse(FundData(spark, data_dir).all_cleaned())
    return W.warehouse_sql(spark, query, tables)


def _cleaned(spark: SparkSession, data_dir: str, job: str, tables: Sequence[str] = TABLE_NAMES) -> str:
    """Clean the tables that a job reads into the job's own area; the folder they are in."""
    cleaned_dir = _job_dir(spark, data_dir, os.path.join(job, "cleaned"))
    run_etl(spark, data_dir, cleaned_dir, tables=tables, quarantine=False)
    return cleaned_dir


def performance_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics job on freshly cleaned tables: metrics report, scorecard and chart tables; rows per output."""
    cleaned = CleanedTables(spark, _cleaned(spark, data_dir, "performance", PERFORMANCE_TABLES))
    return run_performance(spark, cleaned, _job_dir(spark, data_dir, "performance"))


def advanced_analytics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advanced job over a warehouse freshly loaded with the tables it reads; rows per output."""
    location = _job_dir(spark, data_dir, os.path.join("advanced", "warehouse"))
    run_warehouse_load(spark, _cleaned(spark, data_dir, "advanced", ADVANCED_TABLES), location, ADVANCED_TABLES)
    return run_advanced(spark, location, _job_dir(spark, data_dir, "advanced"))


def eda_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory job: profiles and summary tables of every cleaned table; rows per output."""
    return run_eda(spark, CleanedTables(spark, _cleaned(spark, data_dir, "eda")), _job_dir(spark, data_dir, "eda"))


def csv_export_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export job: every cleaned table and six reports as header CSV for spreadsheets and dashboards; rows per export."""
    return run_csv_export(spark, CleanedTables(spark, _cleaned(spark, data_dir, "export")), _job_dir(spark, data_dir, "export"))
