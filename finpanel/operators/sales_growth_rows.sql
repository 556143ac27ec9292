-- uses: statement_panel
-- Yearly sales growth in percent over the company's previous panel row.
SELECT company_id, year,
       100.0 * (CASE WHEN p_sales <> 0 THEN sales / p_sales END - 1) AS growth
FROM (SELECT company_id, year, sales,
             lag(sales) OVER (PARTITION BY company_id ORDER BY year) AS p_sales
      FROM statement_panel) t
