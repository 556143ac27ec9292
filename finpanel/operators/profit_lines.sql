-- uses: statement_panel
-- Cost of goods sold, gross profit, EBITDA and EBIT per company year.
SELECT company_id, year, sales,
       raw_material_cost + power_fuel + other_mfr_exp + employee_cost - change_in_inventory AS cogs,
       sales - (raw_material_cost + power_fuel + other_mfr_exp + employee_cost - change_in_inventory) AS gross_profit,
       sales - (raw_material_cost + power_fuel + other_mfr_exp + employee_cost - change_in_inventory)
         - selling_admin - other_expenses AS ebitda,
       sales - (raw_material_cost + power_fuel + other_mfr_exp + employee_cost - change_in_inventory)
         - selling_admin - other_expenses - depreciation AS ebit,
       ebt, net_profit
FROM statement_panel
