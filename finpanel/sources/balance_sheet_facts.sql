-- uses: statement_panel, profit_lines, margin_growth, turnover_days, return_leverage, anomaly_flags
-- Balance sheet facts of registered companies: amounts as decimals.
-- Values are rounded halves away from zero on their shortest decimal text
-- (1.005 becomes 1.01), then stored at the column's scale.
SELECT company_id, year AS fiscal_year,
       CAST(round(CAST(CAST(total_assets AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS total_assets,
       CAST(round(CAST(CAST(fixed_assets AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS fixed_assets,
       CAST(round(CAST(CAST(capital_employed AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS capital_employed,
       CAST(round(CAST(CAST(total_debt AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS total_debt,
       CAST(round(CAST(CAST(debt AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS debt,
       CAST(round(CAST(CAST(reserves AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS reserves,
       CAST(round(CAST(CAST(equity_share_cap AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS equity_share_cap,
       CAST(round(CAST(CAST(dividend_amount AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS dividend_amount,
       CAST(round(CAST(CAST(debtors AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS debtors,
       CAST(round(CAST(CAST(avg_debtors AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS avg_debtors,
       CAST(round(CAST(CAST(inventory AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS inventory,
       CAST(round(CAST(CAST(payables AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS payables,
       CAST(round(CAST(CAST(cash_operating AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(15, 2)) AS cash_operating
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
