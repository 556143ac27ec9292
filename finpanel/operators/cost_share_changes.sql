-- uses: statement_panel, profit_lines, cost_structure
-- Yearly change of the EBITDA margin and of each cost line's share of sales.
SELECT company_id, year,
       ebitda_margin_pct - lag(ebitda_margin_pct) OVER w AS dm,
       raw_material_cost_pct_sales - lag(raw_material_cost_pct_sales) OVER w AS d1,
       power_fuel_pct_sales - lag(power_fuel_pct_sales) OVER w AS d2,
       other_mfr_exp_pct_sales - lag(other_mfr_exp_pct_sales) OVER w AS d3,
       employee_cost_pct_sales - lag(employee_cost_pct_sales) OVER w AS d4,
       selling_admin_pct_sales - lag(selling_admin_pct_sales) OVER w AS d5,
       other_expenses_pct_sales - lag(other_expenses_pct_sales) OVER w AS d6
FROM cost_structure
WINDOW w AS (PARTITION BY company_id ORDER BY year)
