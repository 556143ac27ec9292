-- uses: return_leverage
-- The ROCE of the company's next panel row.
SELECT company_id, year, roce,
       lead(roce) OVER (PARTITION BY company_id ORDER BY year) AS next_roce
FROM return_leverage
