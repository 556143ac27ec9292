-- uses: statement_cells
-- Every delivered version of each panel cell, numbered in the order of its uploads.
SELECT company_id, year, metric, CAST(row_number() OVER cell AS INTEGER) AS version, upload_id, uploaded_at, value,
       lead(upload_id) OVER cell AS superseded_by, lead(uploaded_at) OVER cell AS superseded_at,
       row_number() OVER cell > 1 AND value IS DISTINCT FROM lag(value) OVER cell AS restated
FROM (SELECT company_id, year, metric, uploaded_at, upload_id, max(value) AS value
      FROM statement_cells GROUP BY ALL) v
WINDOW cell AS (PARTITION BY company_id, year, metric ORDER BY uploaded_at, upload_id)
