-- uses: statement_panel
-- Company years whose debt exceeds 15000 crore.
SELECT company_id, year, debt
FROM statement_panel
WHERE debt > 15000
