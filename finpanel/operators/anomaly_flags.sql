-- uses: statement_panel, profit_lines, return_leverage, turnover_days
-- ROCE and cash conversion cycle more than 1.5 sample standard deviations from
-- the company's own mean; NULL values and single-value companies are false.
SELECT company_id, year,
       coalesce(abs(roce - avg(roce) OVER c) > 1.5 * stddev_samp(roce) OVER c, false)
         AS roce_flag,
       coalesce(abs(ccc - avg(ccc) OVER c) > 1.5 * stddev_samp(ccc) OVER c, false)
         AS cash_conversion_cycle_flag
FROM (SELECT r.company_id, r.year, r.roce, t.cash_conversion_cycle AS ccc
      FROM return_leverage r
      JOIN turnover_days t ON t.company_id = r.company_id AND t.year = r.year) x
WINDOW c AS (PARTITION BY company_id)
