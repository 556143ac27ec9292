-- uses: statement_panel, profit_lines, margin_rows
-- EBITDA margin summary per company; the recent mean covers the three latest rows.
SELECT company_id,
       avg(margin) AS margin_mean,
       avg(CASE WHEN rn <= 3 THEN margin END) AS margin_last3_mean,
       quantile_cont(margin, 0.5) AS margin_median,
       stddev_samp(margin) AS margin_std,
       quantile_cont(margin, 0.25) AS margin_p25,
       quantile_cont(margin, 0.5) AS margin_p50,
       quantile_cont(margin, 0.75) AS margin_p75,
       min(margin) AS margin_min,
       max(margin) AS margin_max
FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY year DESC) AS rn
      FROM margin_rows) t
GROUP BY company_id
