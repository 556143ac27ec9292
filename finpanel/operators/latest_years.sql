-- uses: profit_lines, statement_panel
-- Each company's latest panel row, NULL values kept.
SELECT company_id, year, sales, ebitda, debt, net_profit
FROM (SELECT p.company_id, p.year, p.sales, p.ebitda, s.debt, p.net_profit,
             row_number() OVER (PARTITION BY p.company_id ORDER BY p.year DESC) AS rn
      FROM profit_lines p
      JOIN statement_panel s ON s.company_id = p.company_id AND s.year = p.year) t
WHERE rn = 1
