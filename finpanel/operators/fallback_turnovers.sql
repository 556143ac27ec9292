-- uses: statement_panel
-- Turnovers on credit sales and payables where the company reports them
-- anywhere in its history, else on sales and other liabilities.
SELECT company_id, year,
       round_even(CASE WHEN avg_debtors <> 0 THEN num / avg_debtors END * 1e2, 0) / 1e2
         AS debtor_turnover,
       round_even(CASE WHEN inventory <> 0 THEN num / inventory END * 1e2, 0) / 1e2
         AS inventory_turnover,
       round_even(CASE WHEN den <> 0 THEN sales / den END * 1e2, 0) / 1e2 AS creditor_turnover,
       numerator_source, creditor_source
FROM (
  SELECT *,
         CASE WHEN numerator_source = 'credit_sales' THEN credit_sales ELSE sales END AS num,
         CASE creditor_source WHEN 'payables' THEN payables
                              WHEN 'other_liabilities' THEN other_liabilities END AS den
  FROM (
    SELECT *,
           (debtors + lag(debtors) OVER (PARTITION BY company_id ORDER BY year)) / 2
             AS avg_debtors,
           CASE WHEN count(credit_sales) OVER (PARTITION BY company_id) > 0
                THEN 'credit_sales' ELSE 'sales' END AS numerator_source,
           CASE WHEN count(payables) OVER (PARTITION BY company_id) > 0 THEN 'payables'
                WHEN count(other_liabilities) OVER (PARTITION BY company_id) > 0
                THEN 'other_liabilities' END AS creditor_source
    FROM statement_panel
  ) a
) b
