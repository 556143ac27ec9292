-- uses: statement_panel, capex_nwc, locked_assumptions
-- Years of negative capex, ascending, and whether the locked capex share of
-- sales exceeds the depreciation share.
SELECT l.company_id, 'assumptions' AS stage, 'capex_above_dep' AS "check",
       coalesce(l.capex_pct > l.dep_pct, false) AS passed,
       coalesce(n.years, CAST([] AS INTEGER[])) AS negative_capex_years
FROM locked_assumptions l
LEFT JOIN (SELECT company_id, list(CAST(year AS INTEGER) ORDER BY year)
                                FILTER (WHERE capex < 0) AS years
           FROM capex_nwc GROUP BY company_id) n ON n.company_id = l.company_id
