-- uses: statement_panel
-- Turnovers of sales over average debtors, inventory, payables, fixed assets and
-- capital employed (2 places, half to even); days as 365 over the rounded
-- turnover (0 days for a zero balance against real sales); the cash
-- conversion cycle.
SELECT company_id, year, avg_debtors, capital_employed,
       debtor_turnover, inventory_turnover, creditor_turnover, fixed_asset_turnover,
       capital_turnover, debtor_days, inventory_days, payables_days,
       debtor_days + inventory_days - payables_days AS cash_conversion_cycle
FROM (
  SELECT *,
         CASE WHEN avg_debtors = 0 AND sales <> 0 THEN 0.0
              ELSE round_even(CASE WHEN debtor_turnover <> 0 THEN 365.0 / debtor_turnover END, 0)
         END AS debtor_days,
         CASE WHEN inventory = 0 AND sales <> 0 THEN 0.0
              ELSE round_even(CASE WHEN inventory_turnover <> 0 THEN 365.0 / inventory_turnover END, 0)
         END AS inventory_days,
         CASE WHEN payables = 0 AND sales <> 0 THEN 0.0
              ELSE round_even(CASE WHEN creditor_turnover <> 0 THEN 365.0 / creditor_turnover END, 0)
         END AS payables_days
  FROM (
    SELECT *,
           round_even(CASE WHEN avg_debtors <> 0 THEN sales / avg_debtors END * 1e2, 0) / 1e2
             AS debtor_turnover,
           round_even(CASE WHEN inventory <> 0 THEN sales / inventory END * 1e2, 0) / 1e2
             AS inventory_turnover,
           round_even(CASE WHEN payables <> 0 THEN sales / payables END * 1e2, 0) / 1e2
             AS creditor_turnover,
           round_even(CASE WHEN fixed_assets <> 0 THEN sales / fixed_assets END * 1e2, 0) / 1e2
             AS fixed_asset_turnover,
           round_even(CASE WHEN capital_employed <> 0 THEN sales / capital_employed END * 1e2, 0)
             / 1e2 AS capital_turnover
    FROM (
      SELECT *,
             (debtors + lag(debtors) OVER (PARTITION BY company_id ORDER BY year)) / 2
               AS avg_debtors,
             coalesce(equity_share_cap, 0) + coalesce(reserves, 0) + coalesce(debt, 0)
               AS capital_employed
      FROM statement_panel
    ) a
  ) b
) c
