-- uses: statement_panel, profit_lines
-- EBITDA margin in percent of sales per company year.
SELECT company_id, year, 100.0 * CASE WHEN sales <> 0 THEN ebitda / sales END AS margin
FROM profit_lines
