-- uses: statement_panel
-- The panel up to 2019 stacked with the panel after 2019.
SELECT company_id, year, sales, net_profit FROM statement_panel WHERE year <= 2019
UNION ALL
SELECT company_id, year, sales, net_profit FROM statement_panel WHERE year > 2019
