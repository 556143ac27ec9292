-- uses: return_leverage
-- Unique row number (ties by year) and gapped rank of each company's years by ROCE.
SELECT company_id, year, roce,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY roce DESC NULLS LAST, year)
            AS INTEGER) AS row_num,
       CAST(rank() OVER (PARTITION BY company_id ORDER BY roce DESC NULLS LAST) AS INTEGER)
         AS roce_rank
FROM return_leverage
