-- uses: return_leverage
-- ROCE change in points from the company's previous panel row.
SELECT company_id, year, roce,
       (roce - lag(roce) OVER (PARTITION BY company_id ORDER BY year)) * 100 AS roce_change_pp
FROM return_leverage
