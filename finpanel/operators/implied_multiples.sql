-- uses: dcf_valuation, profit_lines
-- Enterprise value over the latest historical EBITDA, 2 places half to even.
SELECT v.company_id, v.scenario, v.ev, e.ebitda AS latest_ebitda,
       round_even(CASE WHEN e.ebitda <> 0 THEN v.ev / e.ebitda END * 1e2, 0) / 1e2
         AS implied_ev_ebitda
FROM dcf_valuation v
LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY company_id
                                                       ORDER BY year DESC) AS rn
                          FROM profit_lines) p
           WHERE rn = 1) e ON e.company_id = v.company_id
