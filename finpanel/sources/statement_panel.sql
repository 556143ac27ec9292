-- uses: statement_cells
-- The annual panel: per company, year and metric the value of the latest line
-- (greatest uploaded_at, then upload_id, then greatest value), pivoted wide.
SELECT company_id, year,
       max(CASE WHEN metric = 'sales' THEN value END) AS sales,
       max(CASE WHEN metric = 'raw_material_cost' THEN value END) AS raw_material_cost,
       max(CASE WHEN metric = 'change_in_inventory' THEN value END) AS change_in_inventory,
       max(CASE WHEN metric = 'power_fuel' THEN value END) AS power_fuel,
       max(CASE WHEN metric = 'other_mfr_exp' THEN value END) AS other_mfr_exp,
       max(CASE WHEN metric = 'employee_cost' THEN value END) AS employee_cost,
       max(CASE WHEN metric = 'selling_admin' THEN value END) AS selling_admin,
       max(CASE WHEN metric = 'other_expenses' THEN value END) AS other_expenses,
       max(CASE WHEN metric = 'other_income' THEN value END) AS other_income,
       max(CASE WHEN metric = 'depreciation' THEN value END) AS depreciation,
       max(CASE WHEN metric = 'interest' THEN value END) AS interest,
       max(CASE WHEN metric = 'ebt' THEN value END) AS ebt,
       max(CASE WHEN metric = 'tax' THEN value END) AS tax,
       max(CASE WHEN metric = 'net_profit' THEN value END) AS net_profit,
       max(CASE WHEN metric = 'dividend_amount' THEN value END) AS dividend_amount,
       max(CASE WHEN metric = 'equity_share_cap' THEN value END) AS equity_share_cap,
       max(CASE WHEN metric = 'total_debt' THEN value END) AS total_debt,
       max(CASE WHEN metric = 'total_assets' THEN value END) AS total_assets,
       max(CASE WHEN metric = 'equity_shares' THEN value END) AS equity_shares,
       max(CASE WHEN metric = 'reserves' THEN value END) AS reserves,
       max(CASE WHEN metric = 'debt' THEN value END) AS debt,
       max(CASE WHEN metric = 'fixed_assets' THEN value END) AS fixed_assets,
       max(CASE WHEN metric = 'debtors' THEN value END) AS debtors,
       max(CASE WHEN metric = 'inventory' THEN value END) AS inventory,
       max(CASE WHEN metric = 'cash_operating' THEN value END) AS cash_operating,
       max(CASE WHEN metric = 'payables' THEN value END) AS payables,
       max(CASE WHEN metric = 'credit_sales' THEN value END) AS credit_sales,
       max(CASE WHEN metric = 'other_liabilities' THEN value END) AS other_liabilities
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY company_id, year, metric
           ORDER BY uploaded_at DESC, upload_id DESC, value DESC NULLS LAST) AS rn
  FROM statement_cells
) ranked
WHERE rn = 1
GROUP BY company_id, year
