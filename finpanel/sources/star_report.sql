-- uses: statement_panel, profit_lines, margin_growth, turnover_days, return_leverage, anomaly_flags, income_statement_facts, balance_sheet_facts, ratio_facts
-- Company years present in all three facts, with the company name and the
-- headline figures as stored.
SELECT i.company_id, i.fiscal_year, c.company_name, i.sales, i.ebitda, i.ebitda_margin,
       i.net_profit, b.debt, b.capital_employed, r.roce, r.cash_conversion_cycle,
       r.debt_to_ebitda
FROM income_statement_facts i
JOIN balance_sheet_facts b ON b.company_id = i.company_id AND b.fiscal_year = i.fiscal_year
JOIN ratio_facts r ON r.company_id = i.company_id AND r.fiscal_year = i.fiscal_year
JOIN companies c ON c.company_id = i.company_id
