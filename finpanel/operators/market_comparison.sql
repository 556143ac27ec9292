-- uses: implied_multiples, resolved_inputs
-- Implied EV/EBITDA against the company's market multiple and its sector's
-- median multiple (sector code trimmed and upper-cased).
SELECT v.company_id, v.scenario, v.implied_ev_ebitda, r.market_multiple, s.sector_multiple,
       CASE WHEN r.market_multiple <> 0 THEN v.implied_ev_ebitda / r.market_multiple END
         AS vs_market,
       CASE WHEN s.sector_multiple <> 0 THEN v.implied_ev_ebitda / s.sector_multiple END
         AS vs_sector,
       coalesce(v.implied_ev_ebitda < r.market_multiple, false) AS below_market
FROM implied_multiples v
LEFT JOIN resolved_inputs r ON r.company_id = v.company_id
LEFT JOIN (SELECT c.company_id, x.sector_multiple
           FROM companies c
           LEFT JOIN sectors x ON x.sector_code = upper(trim(c.sector_code))) s
  ON s.company_id = v.company_id
