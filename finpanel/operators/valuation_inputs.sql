-- uses: statement_panel, locked_assumptions
-- Locked assumptions of the companies passing all five gates, with the
-- latest panel row's balances that seed the forecast and the equity bridge.
SELECT l.*, a.year AS anchor_year, a.sales AS sales0,
       a.debtors + a.inventory + a.cash_operating - a.payables AS nwc0,
       a.debt AS debt0, a.cash_operating AS cash0, a.equity_shares AS shares0
FROM locked_assumptions l
JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY year DESC) AS rn
                     FROM statement_panel) p
      WHERE rn = 1) a ON a.company_id = l.company_id
WHERE l.wacc IS NOT NULL
  AND coalesce(l.growth_bear < l.growth_base AND l.growth_base < l.growth_bull, false)
  AND coalesce(l.margin_bear < l.margin_base AND l.margin_base < l.margin_bull, false)
  AND coalesce(l.tg < l.wacc, false)
  AND coalesce(l.capex_pct > l.dep_pct, false)
