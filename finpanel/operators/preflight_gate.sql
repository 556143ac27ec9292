-- uses: statement_panel, profit_lines, capex_nwc, cost_of_debt, effective_tax, resolved_inputs, wacc, terminal_growth, sales_growth_rows, margin_rows, scenario_quantiles, reinvestment_rates, locked_assumptions
-- Five gates per company on its locked assumptions; a NULL operand fails.
SELECT company_id, 'preflight' AS stage, 'wacc_present' AS "check", wacc IS NOT NULL AS passed
FROM locked_assumptions
UNION ALL
SELECT company_id, 'preflight', 'growth_ordered',
       coalesce(growth_bear < growth_base AND growth_base < growth_bull, false)
FROM locked_assumptions
UNION ALL
SELECT company_id, 'preflight', 'margin_ordered',
       coalesce(margin_bear < margin_base AND margin_base < margin_bull, false)
FROM locked_assumptions
UNION ALL
SELECT company_id, 'preflight', 'tg_below_wacc', coalesce(tg < wacc, false)
FROM locked_assumptions
UNION ALL
SELECT company_id, 'preflight', 'capex_above_dep', coalesce(capex_pct > dep_pct, false)
FROM locked_assumptions
