-- uses: statement_panel, sales_growth_rows
-- Count, mean, sample std, range and deciles of yearly sales growth per company.
SELECT company_id, count(growth) AS n, avg(growth) AS growth_mean,
       stddev_samp(growth) AS growth_std, min(growth) AS growth_min, max(growth) AS growth_max,
       quantile_cont(growth, 0.1) AS growth_p10, quantile_cont(growth, 0.25) AS growth_p25,
       quantile_cont(growth, 0.5) AS growth_p50, quantile_cont(growth, 0.75) AS growth_p75,
       quantile_cont(growth, 0.9) AS growth_p90
FROM sales_growth_rows
GROUP BY company_id
