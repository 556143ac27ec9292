"""Reference SQL for the queries, used to test the DataFrame plans.

Each ``<name>.sql`` file in the package states in plain SQL (DuckDB dialect)
what the relation ``<name>`` holds, over the input tables registered as views
under their own names.  It sits beside the module that computes the relation.
A file may use other relations by name; its first line then reads
``-- uses: a, b``, and ``reference_sql`` prepends them as common table
expressions in dependency order.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_USES = re.compile(r"^--\s*uses:\s*(.*)$", re.M)


@cache
def _files() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql")}


def available() -> list[str]:
    return sorted(_files())


def sql_body(name: str) -> str:
    return _files()[name].read_text()


def _uses(name: str) -> list[str]:
    m = _USES.search(sql_body(name))
    if not m:
        return []
    return [u.strip() for u in m.group(1).split(",") if u.strip()]


def reference_sql(name: str) -> str:
    """A standalone query for ``name``, with the relations it uses inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses(n):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return sql_body(name)
    ctes = ",\n".join(f"{dep} AS (\n{sql_body(dep).strip()}\n)" for dep in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql_body(name).strip()}\n)"


# Query name -> the relation whose SQL states what the query returns.
QUERY_RELATIONS = {
    "statement_ingest": "statement_panel",
    "statement_versions": "statement_versions",
    "statement_stream_ingest": "statement_panel",
    "statement_quarantine": "statement_quarantine",
    "profit_lines": "profit_lines",
    "margin_growth": "margin_growth",
    "era_labels": "era_labels",
    "safe_inventory_turnover": "safe_inventory_turnover",
    "peak_sales_year": "peak_sales_year",
    "cost_structure": "cost_structure",
    "capex_nwc": "capex_nwc",
    "effective_tax": "effective_tax",
    "cost_of_debt": "cost_of_debt",
    "return_leverage": "return_leverage",
    "roce_screen": "roce_screen",
    "large_roce_changes": "large_roce_changes",
    "roce_trend": "roce_trend",
    "roce_year_rank": "roce_year_rank",
    "roce_quartiles": "roce_quartiles",
    "next_year_roce": "next_year_roce",
    "roce_moving_average": "roce_moving_average",
    "roce_bucket_rank": "roce_bucket_rank",
    "latest_years": "latest_years",
    "debt_threshold_screen": "debt_threshold_screen",
    "year_filter": "year_filter",
    "turnover_days": "turnover_days",
    "anomaly_flags": "anomaly_flags",
    "debtor_basis": "debtor_basis",
    "fallback_turnovers": "fallback_turnovers",
    "top_roce_years": "top_roce_years",
    "income_balance_merge": "income_balance_merge",
    "period_union": "period_union",
    "ratio_summary": "ratio_summary",
    "era_summary": "era_summary",
    "cagr_metrics": "cagr_metrics",
    "cagr_flags": "cagr_flags",
    "metrics_long": "metrics_long",
    "sales_fill": "sales_fill",
    "growth_stats": "growth_stats",
    "margin_stats": "margin_stats",
    "growth_distribution": "growth_distribution",
    "scenario_quantiles": "scenario_quantiles",
    "forward_days": "forward_days",
    "reinvestment_rates": "reinvestment_rates",
    "resolved_inputs": "resolved_inputs",
    "wacc": "wacc",
    "terminal_growth": "terminal_growth",
    "locked_assumptions": "locked_assumptions",
    "preflight_gate": "preflight_gate",
    "share_count_check": "share_count_check",
    "exclusion_impact": "exclusion_impact",
    "margin_driver": "margin_driver",
    "income_statement_facts": "income_statement_facts",
    "balance_sheet_facts": "balance_sheet_facts",
    "ratio_facts": "ratio_facts",
    "star_report": "star_report",
    "peer_report": "peer_report",
    "panel_year_lookup": "panel_year_lookup",
    "dcf_forecast": "dcf_forecast",
    "dcf_valuation": "dcf_valuation",
    "implied_multiples": "implied_multiples",
    "valuation_check": "valuation_check",
    "wacc_growth_grid": "wacc_growth_grid",
    "growth_margin_grid": "growth_margin_grid",
    "driver_ranking": "driver_ranking",
    "metrics_wide": "metrics_wide",
    "grid_monotonic_check": "grid_monotonic_check",
    "ranking_check": "ranking_check",
    "bootstrap_pool": "bootstrap_pool",
    "market_comparison": "market_comparison",
    "capex_check": "capex_check",
    "sector_peers": "sector_peers",
    "sector_trends": "sector_trends",
    "supplier_comparison": "supplier_comparison",
    "statement_reconciliation": "statement_reconciliation",
    "peer_valuation": "peer_valuation",
    "forecast_backtest": "forecast_backtest",
}


def query_sql() -> dict[str, str]:
    """Standalone DuckDB SQL per query name, for the queries that have it."""
    return {q: reference_sql(rel) for q, rel in QUERY_RELATIONS.items()}
