-- uses: sales_growth_rows, margin_rows
-- Complete (growth, margin) pairs outside 2020, 2021 and 2022, growth taken
-- over all rows before the removal, with each company's pool size.
SELECT company_id, year, growth_pct, margin_pct,
       count(*) OVER (PARTITION BY company_id) AS pool_size,
       count(*) OVER (PARTITION BY company_id) < 5 AS small_pool
FROM (SELECT g.company_id, g.year, g.growth AS growth_pct, m.margin AS margin_pct
      FROM sales_growth_rows g
      JOIN margin_rows m ON m.company_id = g.company_id AND m.year = g.year
      WHERE g.year NOT IN (2020, 2021, 2022)
        AND g.growth IS NOT NULL AND m.margin IS NOT NULL) t
