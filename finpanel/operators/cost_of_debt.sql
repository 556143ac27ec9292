-- uses: statement_panel
-- Mean of interest over debt across the company's years, in percent.
SELECT company_id,
       100.0 * avg(CASE WHEN interest IS NOT NULL AND debt <> 0 THEN interest / debt END) AS kd_implied
FROM statement_panel
GROUP BY company_id
