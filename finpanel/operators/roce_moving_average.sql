-- uses: return_leverage
-- Mean of the non-NULL ROCE over this and the two preceding panel rows.
SELECT company_id, year, roce,
       avg(roce) OVER (PARTITION BY company_id ORDER BY year
                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg3
FROM return_leverage
