-- uses: profit_lines
-- Margins over sales and growth over the previous panel row, rounded half to even at 4 places.
SELECT company_id, year,
       round_even(CASE WHEN sales <> 0 THEN gross_profit / sales END * 1e4, 0) / 1e4 AS gross_margin,
       round_even(CASE WHEN sales <> 0 THEN ebitda / sales END * 1e4, 0) / 1e4 AS ebitda_margin,
       round_even(CASE WHEN sales <> 0 THEN ebit / sales END * 1e4, 0) / 1e4 AS ebit_margin,
       round_even(CASE WHEN sales <> 0 THEN ebt / sales END * 1e4, 0) / 1e4 AS ebt_margin,
       round_even(CASE WHEN sales <> 0 THEN net_profit / sales END * 1e4, 0) / 1e4 AS net_margin,
       round_even((CASE WHEN p_sales <> 0 THEN sales / p_sales END - 1) * 1e4, 0) / 1e4 AS sales_growth,
       round_even((CASE WHEN p_ebitda <> 0 THEN ebitda / p_ebitda END - 1) * 1e4, 0) / 1e4 AS ebitda_growth,
       round_even((CASE WHEN p_ebit <> 0 THEN ebit / p_ebit END - 1) * 1e4, 0) / 1e4 AS ebit_growth,
       round_even((CASE WHEN p_np <> 0 THEN net_profit / p_np END - 1) * 1e4, 0) / 1e4 AS net_profit_growth
FROM (
  SELECT *,
         lag(sales) OVER w AS p_sales, lag(ebitda) OVER w AS p_ebitda,
         lag(ebit) OVER w AS p_ebit, lag(net_profit) OVER w AS p_np
  FROM profit_lines
  WINDOW w AS (PARTITION BY company_id ORDER BY year)
) t
