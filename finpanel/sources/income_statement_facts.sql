-- uses: statement_panel, profit_lines, margin_growth, turnover_days, return_leverage, anomaly_flags
-- Income statement facts of registered companies: amounts and rates as decimals.
-- Values are rounded halves away from zero on their shortest decimal text
-- (1.005 becomes 1.01), then stored at the column's scale.
SELECT company_id, year AS fiscal_year,
       CAST(round(CAST(CAST(sales AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS sales,
       CAST(round(CAST(CAST(raw_material_cost AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS raw_material_cost,
       CAST(round(CAST(CAST(change_in_inventory AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS change_in_inventory,
       CAST(round(CAST(CAST(power_fuel AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS power_fuel,
       CAST(round(CAST(CAST(employee_cost AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS employee_cost,
       CAST(round(CAST(CAST(selling_admin AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS selling_admin,
       CAST(round(CAST(CAST(other_expenses AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS other_expenses,
       CAST(round(CAST(CAST(other_income AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS other_income,
       CAST(round(CAST(CAST(cogs AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS cogs,
       CAST(round(CAST(CAST(gross_profit AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS gross_profit,
       CAST(round(CAST(CAST(ebitda AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS ebitda,
       CAST(round(CAST(CAST(ebit AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS ebit,
       CAST(round(CAST(CAST(interest AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS interest,
       CAST(round(CAST(CAST(depreciation AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS depreciation,
       CAST(round(CAST(CAST(ebt AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS ebt,
       CAST(round(CAST(CAST(tax AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS tax,
       CAST(round(CAST(CAST(net_profit AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS net_profit,
       CAST(round(CAST(CAST(gross_margin AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(10, 4)) AS gross_margin,
       CAST(round(CAST(CAST(ebitda_margin AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(10, 4)) AS ebitda_margin,
       CAST(round(CAST(CAST(ebit_margin AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(10, 4)) AS ebit_margin,
       CAST(round(CAST(CAST(ebt_margin AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(10, 4)) AS ebt_margin,
       CAST(round(CAST(CAST(net_margin AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(10, 4)) AS net_margin,
       CAST(round(CAST(CAST(sales_growth AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(10, 4)) AS sales_growth,
       CAST(round(CAST(CAST(ebitda_growth AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(10, 4)) AS ebitda_growth,
       CAST(round(CAST(CAST(ebit_growth AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(10, 4)) AS ebit_growth,
       CAST(round(CAST(CAST(net_profit_growth AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(10, 4)) AS net_profit_growth
FROM (SELECT s.*, p.cogs, p.gross_profit, p.ebitda, p.ebit,
             m.gross_margin, m.ebitda_margin, m.ebit_margin, m.ebt_margin, m.net_margin,
             m.sales_growth, m.ebitda_growth, m.ebit_growth, m.net_profit_growth,
             t.avg_debtors, t.capital_employed, t.debtor_turnover, t.inventory_turnover,
             t.creditor_turnover, t.fixed_asset_turnover, t.capital_turnover, t.debtor_days,
             t.inventory_days, t.payables_days, t.cash_conversion_cycle,
             r.roce, r.interest_coverage, r.debt_to_ebitda,
             a.roce_flag, a.cash_conversion_cycle_flag
      FROM statement_panel s
      JOIN profit_lines p ON p.company_id = s.company_id AND p.year = s.year
      JOIN margin_growth m ON m.company_id = s.company_id AND m.year = s.year
      JOIN turnover_days t ON t.company_id = s.company_id AND t.year = s.year
      JOIN return_leverage r ON r.company_id = s.company_id AND r.year = s.year
      JOIN anomaly_flags a ON a.company_id = s.company_id AND a.year = s.year
      WHERE s.company_id IN (SELECT company_id FROM companies)) x
