-- uses: statement_panel, sales_growth_rows
-- Sales growth summary per company: mean, median, sample std, quartiles, the
-- mean of the three latest growths, and that mean again with growth
-- recomputed after removing the shock years 2020 and 2021.
SELECT a.company_id, growth_mean, growth_last3_mean, growth_median, growth_std,
       growth_p25, growth_p50, growth_p75, growth_last3_mean_ex_shock
FROM (
  SELECT company_id,
         avg(growth) AS growth_mean,
         avg(CASE WHEN growth IS NOT NULL AND rn <= 3 THEN growth END) AS growth_last3_mean,
         quantile_cont(growth, 0.5) AS growth_median,
         stddev_samp(growth) AS growth_std,
         quantile_cont(growth, 0.25) AS growth_p25,
         quantile_cont(growth, 0.5) AS growth_p50,
         quantile_cont(growth, 0.75) AS growth_p75
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id, growth IS NULL
                                     ORDER BY year DESC) AS rn
        FROM sales_growth_rows) g
  GROUP BY company_id
) a
LEFT JOIN (
  SELECT company_id, avg(CASE WHEN rn <= 3 THEN growth END) AS growth_last3_mean_ex_shock
  FROM (SELECT *, row_number() OVER (PARTITION BY company_id, growth IS NULL
                                     ORDER BY year DESC) AS rn
        FROM (SELECT company_id, year,
                     100.0 * (CASE WHEN p_sales <> 0 THEN sales / p_sales END - 1) AS growth
              FROM (SELECT company_id, year, sales,
                           lag(sales) OVER (PARTITION BY company_id ORDER BY year) AS p_sales
                    FROM statement_panel
                    WHERE year NOT IN (2020, 2021)) k) x) y
  GROUP BY company_id
) b ON b.company_id = a.company_id
