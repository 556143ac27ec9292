-- uses: statement_panel, cost_of_debt, effective_tax, resolved_inputs, wacc
-- Terminal growth: the smaller of 4 points and the 2-place WACC less 2
-- points; NULL with WACC (never the cap alone).
SELECT company_id, wacc_locked, tg, coalesce(tg < wacc_locked, false) AS tg_below_wacc
FROM (SELECT company_id, wacc_locked,
             CASE WHEN wacc_locked IS NOT NULL THEN least(4.0, wacc_locked - 2.0) END AS tg
      FROM (SELECT company_id, round_even(wacc * 1e2, 0) / 1e2 AS wacc_locked FROM wacc) a) b
