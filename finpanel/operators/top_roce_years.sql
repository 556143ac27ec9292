-- uses: return_leverage
-- The ten company years with the highest ROCE over all companies.
SELECT company_id, year, roce, CAST(position AS INTEGER) AS position
FROM (SELECT company_id, year, roce,
             row_number() OVER (ORDER BY roce DESC, company_id, year) AS position
      FROM return_leverage
      WHERE roce IS NOT NULL) t
WHERE position <= 10
