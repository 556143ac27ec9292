-- uses: driver_ranking
-- Driver swings never rise as the rank worsens; NULL swings are skipped.
SELECT company_id, 'integrity' AS stage, 'ranking_order' AS "check",
       NOT bool_or(coalesce(swing > prev_swing, false)) AS passed
FROM (SELECT *, last_value(swing IGNORE NULLS) OVER (
                  PARTITION BY company_id ORDER BY rank
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_swing
      FROM driver_ranking) t
GROUP BY company_id
