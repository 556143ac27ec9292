-- uses: statement_panel
-- Mean of tax over pre-tax profit across the company's profitable years, in percent.
SELECT company_id,
       100.0 * avg(CASE WHEN ebt > 0 AND tax IS NOT NULL THEN tax / ebt END) AS tax_rate_implied
FROM statement_panel
GROUP BY company_id
