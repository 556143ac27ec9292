-- uses: statement_panel, profit_lines
-- Income-statement columns with the balance-sheet columns of the same company year.
SELECT p.company_id, p.year, p.sales, p.ebitda, p.net_profit,
       s.debt, s.reserves, s.equity_share_cap, s.inventory
FROM profit_lines p
LEFT JOIN statement_panel s ON s.company_id = p.company_id AND s.year = p.year
