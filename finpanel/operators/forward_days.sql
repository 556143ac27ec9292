-- uses: statement_panel, turnover_days
-- Means of debtor, inventory and payables days over each company's three latest rows.
SELECT company_id,
       avg(CASE WHEN rn <= 3 THEN debtor_days END) AS dso_fwd,
       avg(CASE WHEN rn <= 3 THEN inventory_days END) AS dio_fwd,
       avg(CASE WHEN rn <= 3 THEN payables_days END) AS dpo_fwd
FROM (SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY year DESC) AS rn
      FROM turnover_days) t
GROUP BY company_id
