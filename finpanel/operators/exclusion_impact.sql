-- uses: statement_panel, profit_lines, sales_growth_rows, margin_rows
-- Growth quartiles and median margin over all years and outside 2020 and
-- 2021 (growth computed before removal), and how far they move.
SELECT company_id,
       g25a AS growth_p25_all, g25x AS growth_p25_ex, abs(g25a - g25x) AS growth_p25_gap,
       g50a AS growth_p50_all, g50x AS growth_p50_ex, abs(g50a - g50x) AS growth_p50_gap,
       g75a AS growth_p75_all, g75x AS growth_p75_ex, abs(g75a - g75x) AS growth_p75_gap,
       m50a AS margin_p50_all, m50x AS margin_p50_ex, abs(m50a - m50x) AS margin_p50_gap,
       abs(m50a - m50x) < 1 AS margin_gap_small, 'excluded' AS decision
FROM (
  SELECT g.company_id,
         quantile_cont(g.growth, 0.25) AS g25a,
         quantile_cont(CASE WHEN g.year NOT IN (2020, 2021) THEN g.growth END, 0.25) AS g25x,
         quantile_cont(g.growth, 0.5) AS g50a,
         quantile_cont(CASE WHEN g.year NOT IN (2020, 2021) THEN g.growth END, 0.5) AS g50x,
         quantile_cont(g.growth, 0.75) AS g75a,
         quantile_cont(CASE WHEN g.year NOT IN (2020, 2021) THEN g.growth END, 0.75) AS g75x,
         quantile_cont(m.margin, 0.5) AS m50a,
         quantile_cont(CASE WHEN g.year NOT IN (2020, 2021) THEN m.margin END, 0.5) AS m50x
  FROM sales_growth_rows g
  JOIN margin_rows m ON m.company_id = g.company_id AND m.year = g.year
  GROUP BY g.company_id
) t
