-- uses: statement_panel, profit_lines, cost_of_debt, effective_tax, resolved_inputs, dcf_valuation
-- Value per share at the median market multiple of the sector's other companies, beside the base case's.
WITH members AS (
  SELECT c.company_id, s.sector_code, r.market_multiple
  FROM companies c JOIN sectors s ON s.sector_code = upper(trim(c.sector_code))
  LEFT JOIN resolved_inputs r ON r.company_id = c.company_id),
peers AS (
  SELECT m.company_id, count(o.market_multiple) AS n_peers, median(o.market_multiple) AS peer_multiple
  FROM members m LEFT JOIN members o ON o.sector_code = m.sector_code AND o.company_id <> m.company_id
  GROUP BY m.company_id),
latest AS (
  SELECT p.*, l.ebitda FROM statement_panel p JOIN profit_lines l ON l.company_id = p.company_id AND l.year = p.year
  QUALIFY row_number() OVER (PARTITION BY p.company_id ORDER BY p.year DESC) = 1),
valued AS (
  SELECT company_id, n_peers, peer_multiple, peer_multiple * ebitda AS peer_ev,
         (peer_multiple * ebitda - debt + cash_operating) * 1e7 / nullif(equity_shares, 0) AS peer_value
  FROM peers JOIN latest USING (company_id))
SELECT v.*, d.value_per_share AS dcf_value, d.value_per_share / nullif(v.peer_value, 0) AS dcf_to_peer
FROM valued v LEFT JOIN dcf_valuation d ON d.company_id = v.company_id AND d.scenario = 'base'
