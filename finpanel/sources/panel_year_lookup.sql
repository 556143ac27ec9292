-- uses: statement_panel, profit_lines, return_leverage
-- Each company's figures for the year 2024.
SELECT s.company_id, s.year, s.sales, p.ebitda, r.roce, r.debt_to_ebitda, r.credit
FROM statement_panel s
JOIN profit_lines p ON p.company_id = s.company_id AND p.year = s.year
JOIN return_leverage r ON r.company_id = s.company_id AND r.year = s.year
WHERE s.year = 2024
