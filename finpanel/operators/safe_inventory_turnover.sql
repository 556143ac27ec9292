-- uses: statement_panel
-- Unrounded sales over inventory; NULL for a missing or zero inventory.
SELECT company_id, year,
       CASE WHEN inventory <> 0 THEN sales / inventory END AS inventory_turnover_raw
FROM statement_panel
