-- uses: statement_panel, profit_lines
-- ROCE over capital employed (NULL terms as 0), interest coverage and debt to
-- EBITDA, rounded half to even, with the credit signal judged on the rounded
-- debt to EBITDA (cut-offs 3 and 1.5).
SELECT company_id, year, roce, interest_coverage, debt_to_ebitda,
       CASE WHEN debt_to_ebitda > 3.0 THEN 'Stress'
            WHEN debt_to_ebitda > 1.5 THEN 'Watch'
            WHEN debt_to_ebitda IS NULL AND debt > 0 AND ebitda = 0 THEN 'Stress'
            ELSE 'Healthy' END AS credit
FROM (
  SELECT s.company_id, s.year, s.debt, p.ebitda,
         round_even(CASE WHEN s.ce <> 0 THEN p.ebit / s.ce END * 1e4, 0) / 1e4 AS roce,
         round_even(CASE WHEN s.interest <> 0 THEN p.ebit / s.interest END * 1e2, 0) / 1e2
           AS interest_coverage,
         round_even(CASE WHEN p.ebitda <> 0 THEN s.debt / p.ebitda END * 1e1, 0) / 1e1
           AS debt_to_ebitda
  FROM (SELECT *, coalesce(equity_share_cap, 0) + coalesce(reserves, 0) + coalesce(debt, 0) AS ce
        FROM statement_panel) s
  JOIN profit_lines p ON p.company_id = s.company_id AND p.year = s.year
) t
