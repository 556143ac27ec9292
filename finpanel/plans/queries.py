"""Named queries over one delivery folder.

Each function takes a session and the folder holding the input tables
(``statement_lines``, ``market_inputs``, ``companies``, ``sectors``,
``ticker_requests``) and returns the result as a DataFrame.  Queries whose job
stores a table write it to a new folder under the session's shared checkpoint
folder and return what was stored.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators import assumptions, peers, quality, ratios, reshape, shock_windows, suppliers, trends
from finpanel.plans import jobs
from finpanel.plans.pipeline import Pipeline
from finpanel.session import scratch_dir
from finpanel.sources import registry, star, statements
from finpanel.sources.tables import read_table, table_glob, table_path
from finpanel.streaming import statement_stream

# Columns of a check result; the integrity report also reads each check's
# free-text detail, which the check queries leave out.
CHECK_COLUMNS = ("company_id", "stage", "check", "passed")

log = logging.getLogger(__name__)


def _p(spark: SparkSession, root: str) -> Pipeline:
    return Pipeline.from_root(spark, root)


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return jobs.write_table(df, scratch_dir(spark, name))


# ------------------------------------------------------------- ingest

def statement_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_dir(spark, "statement_ingest")
    return jobs.ingest_statements(read_table(spark, root, "statement_lines"),
                                  f"{out}/panel", f"{out}/quarantine")


def statement_quarantine(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_dir(spark, "statement_quarantine")
    jobs.ingest_statements(read_table(spark, root, "statement_lines"),
                           f"{out}/panel", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def statement_versions(spark: SparkSession, root: str) -> DataFrame:
    return statements.statement_versions(read_table(spark, root, "statement_lines"))


def statement_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    state = scratch_dir(spark, "statement_stream")
    q = statement_stream.start_statement_stream(
        spark, table_glob(root, "statement_lines"), state)
    q.awaitTermination()
    return statement_stream.read_maintained_panel(spark, state)


# ------------------------------------------------------------ ratios

def ratio_panel(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).ratio_panel


def profit_lines(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).profit


def margin_growth(spark: SparkSession, root: str) -> DataFrame:
    return ratios.margin_growth(_p(spark, root).panel)


def turnover_days(spark: SparkSession, root: str) -> DataFrame:
    return ratios.turnover_days(_p(spark, root).panel)


def return_leverage(spark: SparkSession, root: str) -> DataFrame:
    return ratios.return_leverage(_p(spark, root).panel)


def era_labels(spark: SparkSession, root: str) -> DataFrame:
    return ratios.era_labels(_p(spark, root).panel)


def anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    return ratios.anomaly_flags(_p(spark, root).panel)


def capex_nwc(spark: SparkSession, root: str) -> DataFrame:
    return ratios.capex_nwc(_p(spark, root).panel)


def sales_fill(spark: SparkSession, root: str) -> DataFrame:
    """The filled sales; companies that still have gaps are listed in a table beside them."""
    out = scratch_dir(spark, "sales_fill")
    filled = jobs.write_table(ratios.sales_fill(_p(spark, root).panel), f"{out}/sales")
    gaps = jobs.write_table(ratios.sales_gaps(filled), f"{out}/gaps").count()
    if gaps:
        log.warning("%d companies fail the no-gap check on sales: see %s/gaps", gaps, out)
    return filled


def cost_structure(spark: SparkSession, root: str) -> DataFrame:
    return ratios.cost_structure(_p(spark, root).panel)


def fallback_turnovers(spark: SparkSession, root: str) -> DataFrame:
    return ratios.fallback_turnovers(_p(spark, root).panel)


def debtor_basis(spark: SparkSession, root: str) -> DataFrame:
    return ratios.debtor_basis(_p(spark, root).panel)


def safe_inventory_turnover(spark: SparkSession, root: str) -> DataFrame:
    return ratios.safe_inventory_turnover(_p(spark, root).panel)


# ---------------------------------------------------------- reshaping

def metrics_long(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).metrics_long


def metrics_wide(spark: SparkSession, root: str) -> DataFrame:
    return reshape.metrics_wide(_p(spark, root).metrics_long)


def year_filter(spark: SparkSession, root: str) -> DataFrame:
    df = _p(spark, root).profit.select("company_id", "year", "sales", "ebitda", "net_profit")
    return reshape.year_filter(df)


def debt_threshold_screen(spark: SparkSession, root: str) -> DataFrame:
    return reshape.debt_threshold_screen(_p(spark, root).panel)


def income_balance_merge(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return reshape.income_balance_merge(p.profit, p.panel)


def period_union(spark: SparkSession, root: str) -> DataFrame:
    return reshape.period_union(_p(spark, root).panel)


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return reshape.column_profile(_p(spark, root).ratio_panel)


# ------------------------------------------------------------- trends

def latest_years(spark: SparkSession, root: str) -> DataFrame:
    return trends.latest_years(_p(spark, root).ratio_panel)


def peak_sales_year(spark: SparkSession, root: str) -> DataFrame:
    return trends.peak_sales_year(_p(spark, root).panel)


def top_roce_years(spark: SparkSession, root: str) -> DataFrame:
    return trends.top_roce_years(_p(spark, root).ratio_panel)


def ratio_summary(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).ratio_summary


def era_summary(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).era_summary


def cagr_metrics(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).cagr_metrics


def cagr_flags(spark: SparkSession, root: str) -> DataFrame:
    return trends.cagr_flags(_p(spark, root).cagr_metrics)


def roce_screen(spark: SparkSession, root: str) -> DataFrame:
    return trends.roce_screen(_p(spark, root).ratio_panel)


def large_roce_changes(spark: SparkSession, root: str) -> DataFrame:
    return trends.large_roce_changes(_p(spark, root).ratio_panel)


def roce_year_rank(spark: SparkSession, root: str) -> DataFrame:
    return trends.roce_year_rank(_p(spark, root).ratio_panel)


def roce_bucket_rank(spark: SparkSession, root: str) -> DataFrame:
    return trends.roce_bucket_rank(_p(spark, root).ratio_panel)


def roce_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return trends.roce_quartiles(_p(spark, root).ratio_panel)


def next_year_roce(spark: SparkSession, root: str) -> DataFrame:
    return trends.next_year_roce(_p(spark, root).ratio_panel)


def roce_moving_average(spark: SparkSession, root: str) -> DataFrame:
    return trends.roce_moving_average(_p(spark, root).ratio_panel)


def roce_trend(spark: SparkSession, root: str) -> DataFrame:
    return trends.roce_trend(_p(spark, root).ratio_panel)


# -------------------------------------------------------- assumptions

def growth_stats(spark: SparkSession, root: str) -> DataFrame:
    return assumptions.growth_stats(_p(spark, root).panel)


def margin_stats(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).margin_stats


def growth_distribution(spark: SparkSession, root: str) -> DataFrame:
    return assumptions.growth_distribution(_p(spark, root).panel)


def exclusion_impact(spark: SparkSession, root: str) -> DataFrame:
    return assumptions.exclusion_impact(_p(spark, root).panel)


def scenario_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).scenario_quantiles


def margin_driver(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).margin_driver


def forward_days(spark: SparkSession, root: str) -> DataFrame:
    return assumptions.forward_days(_p(spark, root).ratio_panel)


def reinvestment_rates(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).reinvestment_rates


def effective_tax(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).effective_tax


def cost_of_debt(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).cost_of_debt


def resolved_inputs(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).resolved_inputs


def wacc(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).wacc


def terminal_growth(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).terminal_growth


def locked_assumptions(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _p(spark, root).locked, "locked_assumptions")


def preflight_gate(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).preflight


def share_count_check(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).share_count_check


def capex_check(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).capex_check


# ---------------------------------------------------------- valuation

def dcf_forecast(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).forecast


def dcf_valuation(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _p(spark, root).valuation, "dcf_valuation")


def implied_multiples(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).implied_multiples


def market_comparison(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).market_comparison


def market_implied_growth(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).market_implied_growth


def valuation_history(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).valuation_history


def valuation_bridge(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).valuation_bridge


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).forecast_backtest


def sector_peers(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).sector_peers


def sector_trends(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return peers.sector_trends(p.panel, p.companies, p.sectors)


def shock_window_values(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return shock_windows.shock_window_values(p.panel, p.market_inputs)


def supplier_comparison(spark: SparkSession, root: str) -> DataFrame:
    return suppliers.supplier_comparison(read_table(spark, root, "statement_lines"), read_table(spark, root, "agency_lines"))


def peer_valuation(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).peer_valuation


# -------------------------------------------------------- sensitivity

def wacc_growth_grid(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _p(spark, root).wacc_growth_grid, "wacc_growth_grid")


def growth_margin_grid(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).growth_margin_grid


def driver_ranking(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).driver_ranking


def bootstrap_pool(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).bootstrap_pool


def bootstrap_values(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).bootstrap_values


def bootstrap_summary(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).bootstrap_summary


def sensitivity_digest(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).sensitivity_digest


def company_synthesis(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, _p(spark, root).synthesis, "company_synthesis")


# ------------------------------------------------------------ quality

def assumption_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Locked assumptions stored by one run, reconciled against a fresh derivation."""
    stored = _stored(spark, _p(spark, root).locked, "locked_assumptions")
    return _p(spark, root).reconciliation(stored).select(*CHECK_COLUMNS)


def statement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.statement_reconciliation(_p(spark, root).panel)


def valuation_check(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).valuation_check.select(*CHECK_COLUMNS)


def grid_monotonic_check(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).grid_monotonic_check


def bootstrap_check(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).bootstrap_check


def ranking_check(spark: SparkSession, root: str) -> DataFrame:
    return _p(spark, root).ranking_check


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return jobs.write_integrity(p, scratch_dir(spark, "integrity_checks"))


def completeness_check(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    required = {
        "ratio_panel": p.ratio_panel, "locked_assumptions": p.locked,
        "dcf_valuation": p.valuation, "wacc_growth_grid": p.wacc_growth_grid,
        "bootstrap_summary": p.bootstrap_summary, "driver_ranking": p.driver_ranking,
    }
    return quality.completeness_check(read_table(spark, root, "companies"), required)


# ------------------------------------------------------------- tables

def register_tickers(spark: SparkSession, root: str) -> DataFrame:
    """Registers the requested tickers in a copy of the company table."""
    out = scratch_dir(spark, "register_tickers")
    jobs.write_table(read_table(spark, root, "companies"), f"{out}/companies")
    return registry.register(spark, f"{out}/companies", read_table(spark, root, "ticker_requests"))


def income_statement_facts(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return star.income_statement_facts(p.ratio_panel, p.companies)


def balance_sheet_facts(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return star.balance_sheet_facts(p.ratio_panel, p.companies)


def ratio_facts(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return star.ratio_facts(p.ratio_panel, p.companies)


def star_schema_load(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    return star.load_star(spark, scratch_dir(spark, "star"), p.ratio_panel, p.companies)


def _loaded_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    p = _p(spark, root)
    out = scratch_dir(spark, "star")
    star.load_star(spark, out, p.ratio_panel, p.companies)
    return star.read_star(spark, out)


def star_report(spark: SparkSession, root: str) -> DataFrame:
    return star.star_report(_loaded_star(spark, root))


def peer_report(spark: SparkSession, root: str) -> DataFrame:
    report = star.peer_report(star.star_report(_loaded_star(spark, root)))
    return _stored(spark, report, "peer_report")


def panel_year_lookup(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    return jobs.panel_year_lookup(_p(spark, root).ratio_panel,
                                  scratch_dir(spark, "panel_by_year"), year)


def publish_results(spark: SparkSession, root: str) -> DataFrame:
    p = _p(spark, root)
    results = {
        "ratio_panel": p.ratio_panel, "ratio_summary": p.ratio_summary,
        "era_summary": p.era_summary, "cagr_metrics": p.cagr_metrics,
        "locked_assumptions": p.locked, "dcf_valuation": p.valuation,
        "wacc_growth_grid": p.wacc_growth_grid, "bootstrap_summary": p.bootstrap_summary,
        "driver_ranking": p.driver_ranking,
        "integrity_report": quality.integrity_report(p.integrity_checks()),
    }
    out = scratch_dir(spark, "published")
    jobs.write_forecasts(p.forecast, out)
    return jobs.publish_results(spark, results, out)


def valuation_run(spark: SparkSession, root: str) -> DataFrame:
    return jobs.valuation_run(_p(spark, root), scratch_dir(spark, "valuation_run"))
