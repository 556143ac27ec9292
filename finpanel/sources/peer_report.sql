-- uses: statement_panel, profit_lines, margin_growth, turnover_days, return_leverage, anomaly_flags, income_statement_facts, balance_sheet_facts, ratio_facts, star_report
-- ROCE change in points over the previous fiscal year, gapped ROCE rank and
-- ROCE quartile within each company.
SELECT company_id, fiscal_year, company_name, ebitda_margin, debt, capital_employed,
       cash_conversion_cycle, roce,
       CAST((roce - lag(roce) OVER (PARTITION BY company_id ORDER BY fiscal_year)) * 100
            AS DOUBLE) AS roce_change_pct,
       CAST(rank() OVER (PARTITION BY company_id ORDER BY roce DESC NULLS LAST) AS INTEGER)
         AS roce_rank,
       CAST(ntile(4) OVER (PARTITION BY company_id ORDER BY roce DESC NULLS LAST, fiscal_year)
            AS INTEGER) AS roce_quartile
FROM star_report
