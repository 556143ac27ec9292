-- uses: return_leverage
-- Company years with ROCE above 1.0, beside the company's mean ROCE.
SELECT company_id, year, roce, mean_roce
FROM (SELECT company_id, year, roce, avg(roce) OVER (PARTITION BY company_id) AS mean_roce
      FROM return_leverage) t
WHERE roce > 1.0
