-- uses: statement_panel
-- Sales carried forward from the company's latest earlier row that has them.
SELECT company_id, year, sales_filled,
       sales IS NULL AND sales_filled IS NOT NULL AS was_filled
FROM (SELECT company_id, year, sales,
             last_value(sales IGNORE NULLS) OVER (
               PARTITION BY company_id ORDER BY year
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sales_filled
      FROM statement_panel) t
