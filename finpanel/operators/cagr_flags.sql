-- uses: statement_panel, profit_lines, cagr_metrics
-- Debt outgrowing EBITDA, selling costs or inventory outgrowing sales; NULL is false.
SELECT company_id,
       coalesce(debt_cagr > ebitda_cagr, false) AS debt_outpaces_ebitda,
       coalesce(selling_admin_cagr > sales_cagr, false) AS sga_outpaces_sales,
       coalesce(inventory_cagr > sales_cagr, false) AS inventory_outpaces_sales
FROM cagr_metrics
