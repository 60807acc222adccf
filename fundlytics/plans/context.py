"""Lazy access to the raw and cleaned tables of one data folder.

A job builds one ``FundData`` and asks it for cleaned tables; each cleaned
table is planned once and shared by every report that job derives from it,
so Spark sees one plan per table rather than a re-derivation per report.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundlytics.functions.lineage import cut_lineage
from fundlytics.operators import cleaning as C
from fundlytics.operators import metrics as M
from fundlytics.schemas import TABLE_NAMES, clean_schema
from fundlytics.sources.tables import read_raw, table_path


class FundData:
    """Raw and cleaned tables of one folder of raw feeds (one Parquet per table)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    # cleaned tables --------------------------------------------------------

    @cached_property
    def fund_master(self) -> DataFrame:
        return C.clean_fund_master(self.raw("fund_master"))

    @cached_property
    def nav_history(self) -> DataFrame:
        return C.clean_nav_history(self.raw("nav_history"), self.fund_master)

    @cached_property
    def aum_by_fund_house(self) -> DataFrame:
        return C.clean_aum_by_fund_house(self.raw("aum_by_fund_house"))

    @cached_property
    def monthly_sip_inflows(self) -> DataFrame:
        return C.clean_monthly_sip_inflows(self.raw("monthly_sip_inflows"))

    @cached_property
    def category_inflows(self) -> DataFrame:
        return C.clean_category_inflows(self.raw("category_inflows"))

    @cached_property
    def industry_folio_count(self) -> DataFrame:
        return C.clean_industry_folio_count(self.raw("industry_folio_count"))

    @cached_property
    def scheme_performance(self) -> DataFrame:
        return C.clean_scheme_performance(self.raw("scheme_performance"), self.fund_master)

    @cached_property
    def investor_transactions(self) -> DataFrame:
        return C.clean_investor_transactions(self.raw("investor_transactions"), self.fund_master)

    @cached_property
    def portfolio_holdings(self) -> DataFrame:
        return C.clean_portfolio_holdings(self.raw("portfolio_holdings"), self.fund_master)

    @cached_property
    def benchmark_indices(self) -> DataFrame:
        return C.clean_benchmark_indices(self.raw("benchmark_indices"))

    def cleaned(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise KeyError(f"unknown table {name!r}")
        return getattr(self, name)

    def all_cleaned(self) -> dict[str, DataFrame]:
        return {name: self.cleaned(name) for name in TABLE_NAMES}

    # derived tables shared by the metrics reports ---------------------------

    @cached_property
    def benchmark_returns(self) -> DataFrame:
        return M.benchmark_daily_returns(self.benchmark_indices)

    @cached_property
    def fund_metrics(self) -> DataFrame:
        """The per-fund metrics report, computed once and checkpointed.

        It is one row per fund and feeds the scorecard and every chart table;
        checkpointing it (to the cluster's shared checkpoint folder) keeps those
        reports from re-running the NAV pipeline once per branch of their plans.
        """
        return cut_lineage(M.fund_metrics_report(self.fund_master, self.nav_history, self.benchmark_returns))

    @cached_property
    def scored_metrics(self) -> DataFrame:
        return M.scored_metrics(self.fund_metrics)

    @cached_property
    def fund_scorecard(self) -> DataFrame:
        return M.fund_scorecard(self.fund_metrics)


class CleanedTables(FundData):
    """Cleaned tables read back from a folder written by the cleaning job."""

    def __init__(self, spark: SparkSession, cleaned_dir: str):
        super().__init__(spark, cleaned_dir)

    def _read(self, name: str) -> DataFrame:
        cols = [f.name for f in clean_schema(name).fields]
        return self.spark.read.parquet(table_path(self.data_dir, name)).select(*cols)

    fund_master = cached_property(lambda self: self._read("fund_master"))
    nav_history = cached_property(lambda self: self._read("nav_history"))
    aum_by_fund_house = cached_property(lambda self: self._read("aum_by_fund_house"))
    monthly_sip_inflows = cached_property(lambda self: self._read("monthly_sip_inflows"))
    category_inflows = cached_property(lambda self: self._read("category_inflows"))
    industry_folio_count = cached_property(lambda self: self._read("industry_folio_count"))
    scheme_performance = cached_property(lambda self: self._read("scheme_performance"))
    investor_transactions = cached_property(lambda self: self._read("investor_transactions"))
    portfolio_holdings = cached_property(lambda self: self._read("portfolio_holdings"))
    benchmark_indices = cached_property(lambda self: self._read("benchmark_indices"))
