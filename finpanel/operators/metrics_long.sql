-- uses: statement_panel, profit_lines, margin_growth, turnover_days, return_leverage
-- Five headline ratios per company year as (metric, value) rows, NULL values kept.
SELECT company_id, year, 'gross_margin' AS metric, gross_margin AS value FROM margin_growth
UNION ALL
SELECT company_id, year, 'ebitda_margin', ebitda_margin FROM margin_growth
UNION ALL
SELECT company_id, year, 'roce', roce FROM return_leverage
UNION ALL
SELECT company_id, year, 'cash_conversion_cycle', cash_conversion_cycle FROM turnover_days
UNION ALL
SELECT company_id, year, 'debt_to_ebitda', debt_to_ebitda FROM return_leverage
