-- uses: statement_panel
-- Average debtors where the previous row allows it, else year-end debtors.
SELECT company_id, year, coalesce(avg_debtors, debtors) AS debtor_basis,
       CASE WHEN avg_debtors IS NOT NULL THEN 'average'
            WHEN debtors IS NOT NULL THEN 'closing' END AS basis_source
FROM (SELECT *,
             (debtors + lag(debtors) OVER (PARTITION BY company_id ORDER BY year)) / 2
               AS avg_debtors
      FROM statement_panel) t
