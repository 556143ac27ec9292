-- uses: statement_panel, capex_nwc
-- Forward capex and depreciation in percent of sales from the three latest
-- rows outside 2020 and 2021, and the capex share of sales over the three
-- latest rows of all years.
SELECT company_id,
       avg(CASE WHEN NOT shock AND kept_rn <= 3 THEN capex_pct END) AS capex_pct_fwd,
       avg(CASE WHEN NOT shock AND kept_rn <= 3 THEN dep_pct END) AS dep_pct_fwd,
       avg(CASE WHEN rn <= 3 THEN capex_pct_sales END) AS capex_frac_last3
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY company_id ORDER BY year DESC) AS rn,
         row_number() OVER (PARTITION BY company_id, shock ORDER BY year DESC) AS kept_rn
  FROM (SELECT c.company_id, c.year, c.capex_pct_sales, c.year IN (2020, 2021) AS shock,
               100.0 * CASE WHEN s.sales <> 0 THEN c.capex / s.sales END AS capex_pct,
               100.0 * CASE WHEN s.sales <> 0 THEN s.depreciation / s.sales END AS dep_pct
        FROM capex_nwc c
        JOIN statement_panel s ON s.company_id = c.company_id AND s.year = c.year) a
) b
GROUP BY company_id
