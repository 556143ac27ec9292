-- uses: statement_panel, profit_lines, margin_growth, turnover_days, return_leverage
-- Yearly ratios beside the median of the sector's companies and the rank among them, highest first.
WITH rows AS (
  UNPIVOT (SELECT g.company_id, g.year, g.sales_growth, g.ebitda_margin, t.cash_conversion_cycle, l.roce, l.debt_to_ebitda
           FROM margin_growth g JOIN turnover_days t USING (company_id, year) JOIN return_leverage l USING (company_id, year))
  ON sales_growth, ebitda_margin, cash_conversion_cycle, roce, debt_to_ebitda INTO NAME metric VALUE value)
SELECT r.company_id, r.year, r.metric, s.sector_code, r.value, count(*) OVER peers AS n_peers,
       median(r.value) OVER peers AS sector_median,
       rank() OVER (PARTITION BY s.sector_code, r.year, r.metric ORDER BY r.value DESC) AS peer_rank
FROM rows r JOIN companies c ON c.company_id = r.company_id
JOIN sectors s ON s.sector_code = upper(trim(c.sector_code))
WINDOW peers AS (PARTITION BY s.sector_code, r.year, r.metric)
