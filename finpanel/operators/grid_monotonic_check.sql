-- uses: wacc_growth_grid
-- For every terminal growth offset, value per share never rises as WACC
-- rises; NULL cells are skipped.
SELECT company_id, 'integrity' AS stage, 'grid_monotonic' AS "check",
       NOT bool_or(coalesce(value_per_share > prev_value, false)) AS passed
FROM (SELECT *, last_value(value_per_share IGNORE NULLS) OVER (
                  PARTITION BY company_id, tg_offset_bp ORDER BY wacc_offset_bp
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_value
      FROM wacc_growth_grid) t
GROUP BY company_id
