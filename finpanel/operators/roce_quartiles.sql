-- uses: return_leverage
-- Four equal-count ROCE groups per company, best years in group 1.
SELECT company_id, year, roce,
       CAST(ntile(4) OVER (PARTITION BY company_id ORDER BY roce DESC NULLS LAST, year)
            AS INTEGER) AS roce_quartile
FROM return_leverage
