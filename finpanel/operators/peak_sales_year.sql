-- uses: statement_panel
-- Year of each company's highest sales; ties go to the earliest year.
SELECT company_id, year AS peak_year, sales AS peak_sales
FROM (
  SELECT company_id, year, sales,
         row_number() OVER (PARTITION BY company_id ORDER BY sales DESC, year ASC) AS rn
  FROM statement_panel
  WHERE sales IS NOT NULL
) t
WHERE rn = 1
