-- uses: statement_panel, profit_lines, sales_growth_rows, margin_rows
-- Bear, base and bull growth and margin: quartiles outside the shock years
-- 2020 and 2021, growth computed before those rows are removed.
SELECT g.company_id,
       quantile_cont(CASE WHEN g.year NOT IN (2020, 2021) THEN g.growth END, 0.25) AS growth_bear,
       quantile_cont(CASE WHEN g.year NOT IN (2020, 2021) THEN g.growth END, 0.5) AS growth_base,
       quantile_cont(CASE WHEN g.year NOT IN (2020, 2021) THEN g.growth END, 0.75) AS growth_bull,
       quantile_cont(CASE WHEN g.year NOT IN (2020, 2021) THEN m.margin END, 0.25) AS margin_bear,
       quantile_cont(CASE WHEN g.year NOT IN (2020, 2021) THEN m.margin END, 0.5) AS margin_base,
       quantile_cont(CASE WHEN g.year NOT IN (2020, 2021) THEN m.margin END, 0.75) AS margin_bull
FROM sales_growth_rows g
JOIN margin_rows m ON m.company_id = g.company_id AND m.year = g.year
GROUP BY g.company_id
