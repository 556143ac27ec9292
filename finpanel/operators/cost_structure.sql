-- uses: profit_lines, statement_panel
-- EBITDA margin and six cost lines as percentages of sales, unrounded.
SELECT p.company_id, p.year,
       CASE WHEN p.sales <> 0 THEN 100.0 * (f.ebitda / p.sales) END AS ebitda_margin_pct,
       CASE WHEN p.sales <> 0 THEN 100.0 * (p.raw_material_cost / p.sales) END AS raw_material_cost_pct_sales,
       CASE WHEN p.sales <> 0 THEN 100.0 * (p.power_fuel / p.sales) END AS power_fuel_pct_sales,
       CASE WHEN p.sales <> 0 THEN 100.0 * (p.other_mfr_exp / p.sales) END AS other_mfr_exp_pct_sales,
       CASE WHEN p.sales <> 0 THEN 100.0 * (p.employee_cost / p.sales) END AS employee_cost_pct_sales,
       CASE WHEN p.sales <> 0 THEN 100.0 * (p.selling_admin / p.sales) END AS selling_admin_pct_sales,
       CASE WHEN p.sales <> 0 THEN 100.0 * (p.other_expenses / p.sales) END AS other_expenses_pct_sales
FROM statement_panel p JOIN profit_lines f USING (company_id, year)
