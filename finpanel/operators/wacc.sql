-- uses: statement_panel, cost_of_debt, effective_tax, resolved_inputs
-- Cost of equity, after-tax cost of debt and their book-value weights from
-- the company's latest panel row, in percent.
SELECT company_id, ke, kd_after_tax, equity_book, debt_book, e_weight, d_weight,
       e_weight * ke + d_weight * kd_after_tax AS wacc
FROM (
  SELECT r.company_id, r.rf + r.beta * r.erp AS ke,
         r.kd_used * (1 - r.tax_for_kd_used / 100) AS kd_after_tax,
         a.equity_book, a.debt_book,
         CASE WHEN a.equity_book + a.debt_book <> 0
              THEN a.equity_book / (a.equity_book + a.debt_book) END AS e_weight,
         CASE WHEN a.equity_book + a.debt_book <> 0
              THEN a.debt_book / (a.equity_book + a.debt_book) END AS d_weight
  FROM resolved_inputs r
  JOIN (SELECT company_id, reserves + equity_share_cap AS equity_book, debt AS debt_book
        FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY year DESC) AS rn
              FROM statement_panel) p
        WHERE rn = 1) a ON a.company_id = r.company_id
) t
