-- uses: statement_panel, profit_lines
-- Reported totals and profits beside what their parts give, which may differ by one percent.
SELECT company_id, year, "check", reported, expected, round_even((reported - expected) * 1e2, 0) / 1e2 AS gap,
       coalesce(abs(reported - expected) <= 0.01 * abs(reported), false) AS passed
FROM (SELECT company_id, year, 'balance_total' AS "check", total_debt AS reported, total_assets AS expected FROM statement_panel
      UNION ALL
      SELECT s.company_id, s.year, 'pre_tax_profit', s.ebt, p.ebit - s.interest + s.other_income
      FROM statement_panel s JOIN profit_lines p ON p.company_id = s.company_id AND p.year = s.year
      UNION ALL
      SELECT company_id, year, 'net_profit', net_profit, ebt - tax FROM statement_panel) t
