-- uses: statement_panel, profit_lines, margin_growth, turnover_days, return_leverage, anomaly_flags
-- Ratio facts of registered companies as decimals, with the anomaly flags.
-- Values are rounded halves away from zero on their shortest decimal text
-- (1.005 becomes 1.01), then stored at the column's scale.
SELECT company_id, year AS fiscal_year,
       CAST(round(CAST(CAST(debtor_turnover AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS debtor_turnover,
       CAST(round(CAST(CAST(inventory_turnover AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS inventory_turnover,
       CAST(round(CAST(CAST(creditor_turnover AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS creditor_turnover,
       CAST(round(CAST(CAST(fixed_asset_turnover AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS fixed_asset_turnover,
       CAST(round(CAST(CAST(capital_turnover AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS capital_turnover,
       CAST(round(CAST(CAST(debtor_days AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS debtor_days,
       CAST(round(CAST(CAST(inventory_days AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS inventory_days,
       CAST(round(CAST(CAST(payables_days AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS payables_days,
       CAST(round(CAST(CAST(cash_conversion_cycle AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS cash_conversion_cycle,
       CAST(round(CAST(CAST(interest_coverage AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS interest_coverage,
       CAST(round(CAST(CAST(debt_to_ebitda AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(10, 2)) AS debt_to_ebitda,
       CAST(round(CAST(CAST(roce AS VARCHAR) AS DECIMAL(38, 20)), 4) AS DECIMAL(10, 4)) AS roce,
       roce_flag,
       cash_conversion_cycle_flag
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
