-- uses: statement_panel
-- Capital expenditure, net working capital and its change over the previous panel row.
SELECT company_id, year, capex, nwc, nwc - p_nwc AS dNWC,
       CASE WHEN sales <> 0 THEN capex / sales END AS capex_pct_sales
FROM (
  SELECT company_id, year, sales,
         fixed_assets - lag(fixed_assets) OVER w + depreciation AS capex,
         debtors + inventory + cash_operating - payables AS nwc,
         lag(debtors + inventory + cash_operating - payables) OVER w AS p_nwc
  FROM statement_panel
  WINDOW w AS (PARTITION BY company_id ORDER BY year)
) t
