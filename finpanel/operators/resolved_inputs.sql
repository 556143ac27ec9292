-- uses: statement_panel, cost_of_debt, effective_tax
-- Latest market snapshot per company; supplied cost of debt and debt tax
-- unless blank or zero, else the implied ones (tax rounded to 2 places).
SELECT m.company_id, m.as_of, m.rf, m.beta, m.erp, m.face_value, m.market_multiple,
       CASE WHEN m.kd <> 0 THEN m.kd ELSE k.kd_implied END AS kd_used,
       CASE WHEN m.tax_for_kd <> 0 THEN m.tax_for_kd
            ELSE round_even(t.tax_rate_implied * 1e2, 0) / 1e2 END AS tax_for_kd_used,
       CASE WHEN m.kd <> 0 THEN 'supplied' ELSE 'implied' END AS kd_source,
       CASE WHEN m.tax_for_kd <> 0 THEN 'supplied' ELSE 'implied' END AS tax_source
FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY as_of DESC) AS rn
      FROM market_inputs) m
LEFT JOIN cost_of_debt k ON k.company_id = m.company_id
LEFT JOIN effective_tax t ON t.company_id = m.company_id
WHERE m.rn = 1
