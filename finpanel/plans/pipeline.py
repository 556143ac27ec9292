"""The analytics pipeline as one lazily built DataFrame graph.

``Pipeline`` holds the raw inputs and exposes every stage result as a cached
property.  Each property only declares a plan; nothing runs until a result is
written or collected.  Stages share their upstream DataFrames, so a job that
needs several results (the whole valuation run, the synthesis) plans them as
one graph.

The panel is the only reduction of the large line table.  When the session
has a shared checkpoint folder the panel is checkpointed there once, which
cuts its lineage: every later stage reads the small company-year table
instead of re-reducing the lines, and a lost executor does not force the
reduction to run again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators import (
    assumptions, backtest, bootstrap, history, implied_growth, peers, quality, ratios, reshape, sensitivity, synthesis,
    trends, valuation,
)
from finpanel.session import materialize
from finpanel.sources.statements import statement_panel, statement_quarantine
from finpanel.sources.tables import read_table


class Pipeline:
    """Stage results of the statement-to-valuation pipeline for one set of inputs."""

    def __init__(self, lines: DataFrame, market_inputs: DataFrame | None = None,
                 companies: DataFrame | None = None, sectors: DataFrame | None = None,
                 shock_years=ratios.SHOCK_YEARS, n_draws: int = bootstrap.N_DRAWS,
                 seed: int = bootstrap.SEED, cut_lineage: bool = True):
        self.lines = lines
        self.market_inputs = market_inputs
        self.companies = companies
        self.sectors = sectors
        self.shock_years = tuple(shock_years)
        self.n_draws = n_draws
        self.seed = seed
        self.cut_lineage = cut_lineage

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, **kwargs) -> Pipeline:
        """Inputs read from the Parquet tables of one delivery folder."""
        return cls(read_table(spark, root, "statement_lines"),
                   read_table(spark, root, "market_inputs"),
                   read_table(spark, root, "companies"),
                   read_table(spark, root, "sectors"), **kwargs)

    def _need(self, df: DataFrame | None, name: str) -> DataFrame:
        if df is None:
            raise ValueError(f"this result needs the {name} input")
        return df

    # --------------------------------------------------------------- panel
    @cached_property
    def panel(self) -> DataFrame:
        p = statement_panel(self.lines)
        return materialize(p) if self.cut_lineage else p

    @cached_property
    def quarantine(self) -> DataFrame:
        return statement_quarantine(self.lines)

    @cached_property
    def profit(self) -> DataFrame:
        return ratios.profit_lines(self.panel)

    @cached_property
    def ratio_panel(self) -> DataFrame:
        return ratios.ratio_panel(self.panel, self.shock_years)

    # --------------------------------------------------------- assumptions
    @cached_property
    def effective_tax(self) -> DataFrame:
        return assumptions.effective_tax(self.panel)

    @cached_property
    def cost_of_debt(self) -> DataFrame:
        return assumptions.cost_of_debt(self.panel)

    @cached_property
    def resolved_inputs(self) -> DataFrame:
        return assumptions.resolved_inputs(self._need(self.market_inputs, "market_inputs"),
                                           self.cost_of_debt, self.effective_tax)

    @cached_property
    def wacc(self) -> DataFrame:
        return assumptions.wacc(self.resolved_inputs, self.panel)

    @cached_property
    def terminal_growth(self) -> DataFrame:
        return assumptions.terminal_growth(self.wacc)

    @cached_property
    def scenario_quantiles(self) -> DataFrame:
        return assumptions.scenario_quantiles(self.panel, self.shock_years)

    @cached_property
    def reinvestment_rates(self) -> DataFrame:
        return assumptions.reinvestment_rates(self.ratio_panel, self.shock_years)

    @cached_property
    def margin_stats(self) -> DataFrame:
        return assumptions.margin_stats(self.panel)

    @cached_property
    def margin_driver(self) -> DataFrame:
        return assumptions.margin_driver(self.panel)

    @cached_property
    def locked(self) -> DataFrame:
        companies = self.panel.select("company_id").distinct()
        return assumptions.locked_assumptions(
            companies, self.terminal_growth, self.scenario_quantiles, self.reinvestment_rates,
            self.effective_tax)

    @cached_property
    def preflight(self) -> DataFrame:
        return valuation.preflight_gate(self.locked)

    @cached_property
    def valuation_inputs(self) -> DataFrame:
        """Locked assumptions and anchor balances of the companies passing every gate.

        Stored once, like the panel: every valuation, grid and draw reads them.
        """
        inputs = valuation.valuation_inputs(valuation.passing_companies(self.locked), self.panel)
        return materialize(inputs) if self.cut_lineage else inputs

    # ----------------------------------------------------------- valuation
    @cached_property
    def forecast(self) -> DataFrame:
        return valuation.dcf_forecast(self.valuation_inputs)

    @cached_property
    def valuation(self) -> DataFrame:
        return valuation.dcf_valuation(self.valuation_inputs)

    @cached_property
    def implied_multiples(self) -> DataFrame:
        return valuation.implied_multiples(self.valuation, self.profit)

    @cached_property
    def market_comparison(self) -> DataFrame:
        return valuation.market_comparison(
            self.implied_multiples, self.resolved_inputs,
            self._need(self.companies, "companies"), self._need(self.sectors, "sectors"))

    @cached_property
    def market_implied_growth(self) -> DataFrame:
        return implied_growth.market_implied_growth(self.valuation_inputs, self.resolved_inputs, self.profit)

    @cached_property
    def valuation_history(self) -> DataFrame:
        return history.valuation_history(self.lines, self._need(self.market_inputs, "market_inputs"))

    @cached_property
    def valuation_bridge(self) -> DataFrame:
        return history.valuation_bridge(self.lines, self._need(self.market_inputs, "market_inputs"))

    @cached_property
    def forecast_backtest(self) -> DataFrame:
        return backtest.forecast_backtest(self.panel, self.shock_years)

    @cached_property
    def sector_peers(self) -> DataFrame:
        return peers.sector_peers(self.ratio_panel, self._need(self.companies, "companies"),
                                  self._need(self.sectors, "sectors"))

    @cached_property
    def peer_valuation(self) -> DataFrame:
        return peers.peer_valuation(
            self.panel, self.profit, self.valuation, self._need(self.market_inputs, "market_inputs"),
            self._need(self.companies, "companies"), self._need(self.sectors, "sectors"))

    # --------------------------------------------------------- sensitivity
    @cached_property
    def wacc_growth_grid(self) -> DataFrame:
        return sensitivity.wacc_growth_grid(self.valuation_inputs)

    @cached_property
    def growth_margin_grid(self) -> DataFrame:
        return sensitivity.growth_margin_grid(self.valuation_inputs, self.margin_stats)

    @cached_property
    def driver_ranking(self) -> DataFrame:
        return sensitivity.driver_ranking(self.valuation_inputs)

    @cached_property
    def bootstrap_pool(self) -> DataFrame:
        return bootstrap.bootstrap_pool(self.panel)

    @cached_property
    def bootstrap_values(self) -> DataFrame:
        return bootstrap.bootstrap_values(self.bootstrap_pool, self.valuation_inputs,
                                          self.n_draws, self.seed)

    @cached_property
    def bootstrap_summary(self) -> DataFrame:
        return bootstrap.bootstrap_summary(self.bootstrap_values)

    @cached_property
    def sensitivity_digest(self) -> DataFrame:
        return sensitivity.sensitivity_digest(self.wacc_growth_grid, self.growth_margin_grid,
                                              self.bootstrap_summary, self.driver_ranking)

    @cached_property
    def synthesis(self) -> DataFrame:
        return synthesis.company_synthesis(
            self._need(self.companies, "companies"), self.wacc, self.margin_stats,
            self.margin_driver, self.locked, self.valuation, self.driver_ranking,
            self.bootstrap_summary, self.implied_multiples)

    # ------------------------------------------------------------- quality
    @cached_property
    def share_count_check(self) -> DataFrame:
        return quality.share_count_check(self.panel, self.resolved_inputs)

    @cached_property
    def capex_check(self) -> DataFrame:
        return quality.capex_check(self.ratio_panel, self.locked)

    @cached_property
    def valuation_check(self) -> DataFrame:
        return quality.valuation_check(self.valuation)

    @cached_property
    def grid_monotonic_check(self) -> DataFrame:
        return quality.grid_monotonic_check(self.wacc_growth_grid)

    @cached_property
    def bootstrap_check(self) -> DataFrame:
        """The summary and the share to check it against come from one pass over the draws."""
        return quality.bootstrap_check(None, bootstrap.bootstrap_summary(
            self.bootstrap_values, recomputed=quality.negative_share()))

    @cached_property
    def ranking_check(self) -> DataFrame:
        return quality.ranking_check(self.driver_ranking)

    def reconciliation(self, stored_locked: DataFrame) -> DataFrame:
        return quality.assumption_reconciliation(stored_locked, self.locked)

    def integrity_checks(self, stored_locked: DataFrame | None = None) -> DataFrame:
        """Every integrity check row; without stored assumptions the derived ones stand in."""
        stored = stored_locked if stored_locked is not None else self.locked
        return quality.integrity_checks({
            "assumption_reconciliation": self.reconciliation(stored),
            "valuation_check": self.valuation_check,
            "grid_monotonic_check": self.grid_monotonic_check,
            "bootstrap_check": self.bootstrap_check,
            "ranking_check": self.ranking_check,
        })

    # -------------------------------------------------------------- trends
    @cached_property
    def ratio_summary(self) -> DataFrame:
        return trends.ratio_summary(self.ratio_panel)

    @cached_property
    def era_summary(self) -> DataFrame:
        return trends.era_summary(self.ratio_panel)

    @cached_property
    def cagr_metrics(self) -> DataFrame:
        return trends.cagr_metrics(self.panel)

    @cached_property
    def metrics_long(self) -> DataFrame:
        return reshape.metrics_long(self.ratio_panel)
