-- uses: statement_panel, profit_lines, capex_nwc, cost_of_debt, effective_tax, resolved_inputs, wacc, terminal_growth, sales_growth_rows, margin_rows, scenario_quantiles, reinvestment_rates
-- One row of assumptions rounded to 2 places per company with a panel row.
SELECT c.company_id,
       round_even(g.wacc_locked * 1e2, 0) / 1e2 AS wacc,
       round_even(s.growth_bear * 1e2, 0) / 1e2 AS growth_bear,
       round_even(s.growth_base * 1e2, 0) / 1e2 AS growth_base,
       round_even(s.growth_bull * 1e2, 0) / 1e2 AS growth_bull,
       round_even(s.margin_bear * 1e2, 0) / 1e2 AS margin_bear,
       round_even(s.margin_base * 1e2, 0) / 1e2 AS margin_base,
       round_even(s.margin_bull * 1e2, 0) / 1e2 AS margin_bull,
       round_even(g.tg * 1e2, 0) / 1e2 AS tg,
       round_even(r.dep_pct_fwd * 1e2, 0) / 1e2 AS dep_pct,
       round_even(r.capex_pct_fwd * 1e2, 0) / 1e2 AS capex_pct,
       round_even(t.tax_rate_implied * 1e2, 0) / 1e2 AS tax_rate
FROM (SELECT DISTINCT company_id FROM statement_panel) c
LEFT JOIN terminal_growth g ON g.company_id = c.company_id
LEFT JOIN scenario_quantiles s ON s.company_id = c.company_id
LEFT JOIN reinvestment_rates r ON r.company_id = c.company_id
LEFT JOIN effective_tax t ON t.company_id = c.company_id
