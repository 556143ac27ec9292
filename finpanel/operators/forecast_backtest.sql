-- uses: statement_panel, profit_lines, sales_growth_rows, margin_rows
-- Forecasts from every panel year with the quartiles of the years up to it, beside what followed.
-- Growth fades from the quartile to 4 percent over five years.
WITH history AS (
  SELECT a.company_id, a.year AS anchor_year, a.sales AS sales0,
         quantile_cont(g.growth, [0.25, 0.5, 0.75]) AS gs, quantile_cont(m.margin, [0.25, 0.5, 0.75]) AS ms
  FROM profit_lines a
  LEFT JOIN sales_growth_rows g ON g.company_id = a.company_id AND g.year <= a.year AND g.year NOT IN (2020, 2021)
  LEFT JOIN margin_rows m ON m.company_id = g.company_id AND m.year = g.year
  GROUP BY ALL),
quartiles AS (
  SELECT company_id, anchor_year, sales0, q / 4 AS q, round_even(gs[q] * 1e2, 0) / 1e4 AS g, round_even(ms[q] * 1e2, 0) / 1e4 AS m
  FROM history CROSS JOIN range(1, 4) quarters(q)),
forecasts AS (
  SELECT company_id, anchor_year, q, m, t,
         sales0 * list_product([1 + g - (g - 0.04) * (i - 1) / 4 FOR i IN range(1, t + 1)]) AS sales
  FROM quartiles CROSS JOIN range(1, 6) years(t)),
cases AS (
  SELECT company_id, anchor_year, anchor_year + t AS year, t AS years_ahead,
         max(sales) FILTER (q = 0.25) AS low, max(sales) FILTER (q = 0.5) AS sales, max(sales) FILTER (q = 0.75) AS high,
         max(sales * m) FILTER (q = 0.5) AS ebitda
  FROM forecasts GROUP BY ALL)
SELECT c.company_id, c.anchor_year, c.year, c.years_ahead, c.sales AS forecast_sales, p.sales AS actual_sales,
       100 * (c.sales / nullif(p.sales, 0) - 1) AS sales_error_pct, c.ebitda AS forecast_ebitda, p.ebitda AS actual_ebitda,
       CASE WHEN c.low IS NOT NULL AND c.high IS NOT NULL THEN p.sales BETWEEN c.low AND c.high END AS in_range
FROM cases c JOIN profit_lines p ON p.company_id = c.company_id AND p.year = c.year
