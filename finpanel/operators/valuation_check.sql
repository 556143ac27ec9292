-- uses: dcf_valuation
-- Exactly the three scenarios, values rising from bear to bull, every EV positive.
SELECT company_id, 'integrity' AS stage, 'scenario_set' AS "check",
       count(*) = 3 AND count(DISTINCT scenario) = 3
         AND bool_and(scenario IN ('bear', 'base', 'bull')) AS passed
FROM dcf_valuation GROUP BY company_id
UNION ALL
SELECT company_id, 'integrity', 'values_ordered',
       coalesce(max(CASE WHEN scenario = 'bear' THEN value_per_share END)
                  < max(CASE WHEN scenario = 'base' THEN value_per_share END)
                AND max(CASE WHEN scenario = 'base' THEN value_per_share END)
                  < max(CASE WHEN scenario = 'bull' THEN value_per_share END), false)
FROM dcf_valuation GROUP BY company_id
UNION ALL
SELECT company_id, 'integrity', 'ev_positive', coalesce(bool_and(coalesce(ev > 0, false)), false)
FROM dcf_valuation GROUP BY company_id
