-- uses: statement_panel, profit_lines
-- Compound growth per row between each company's earliest and latest panel
-- rows of seven lines; NULL for one row, a missing or zero first value, a
-- missing last value or a sign change.
SELECT company_id, years,
       CASE WHEN years >= 2 AND f_sales <> 0 AND l_sales / f_sales >= 0
            THEN pow(l_sales / f_sales, 1.0 / (years - 1)) - 1 END AS sales_cagr,
       CASE WHEN years >= 2 AND f_ebitda <> 0 AND l_ebitda / f_ebitda >= 0
            THEN pow(l_ebitda / f_ebitda, 1.0 / (years - 1)) - 1 END AS ebitda_cagr,
       CASE WHEN years >= 2 AND f_np <> 0 AND l_np / f_np >= 0
            THEN pow(l_np / f_np, 1.0 / (years - 1)) - 1 END AS net_profit_cagr,
       CASE WHEN years >= 2 AND f_debt <> 0 AND l_debt / f_debt >= 0
            THEN pow(l_debt / f_debt, 1.0 / (years - 1)) - 1 END AS debt_cagr,
       CASE WHEN years >= 2 AND f_sga <> 0 AND l_sga / f_sga >= 0
            THEN pow(l_sga / f_sga, 1.0 / (years - 1)) - 1 END AS selling_admin_cagr,
       CASE WHEN years >= 2 AND f_debtors <> 0 AND l_debtors / f_debtors >= 0
            THEN pow(l_debtors / f_debtors, 1.0 / (years - 1)) - 1 END AS debtors_cagr,
       CASE WHEN years >= 2 AND f_inv <> 0 AND l_inv / f_inv >= 0
            THEN pow(l_inv / f_inv, 1.0 / (years - 1)) - 1 END AS inventory_cagr
FROM (
  SELECT s.company_id, count(*) AS years,
         arg_min_null(s.sales, s.year) AS f_sales, arg_max_null(s.sales, s.year) AS l_sales,
         arg_min_null(p.ebitda, s.year) AS f_ebitda, arg_max_null(p.ebitda, s.year) AS l_ebitda,
         arg_min_null(s.net_profit, s.year) AS f_np, arg_max_null(s.net_profit, s.year) AS l_np,
         arg_min_null(s.debt, s.year) AS f_debt, arg_max_null(s.debt, s.year) AS l_debt,
         arg_min_null(s.selling_admin, s.year) AS f_sga,
         arg_max_null(s.selling_admin, s.year) AS l_sga,
         arg_min_null(s.debtors, s.year) AS f_debtors,
         arg_max_null(s.debtors, s.year) AS l_debtors,
         arg_min_null(s.inventory, s.year) AS f_inv, arg_max_null(s.inventory, s.year) AS l_inv
  FROM statement_panel s
  JOIN profit_lines p ON p.company_id = s.company_id AND p.year = s.year
  GROUP BY s.company_id
) t
