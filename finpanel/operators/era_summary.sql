-- uses: statement_panel, profit_lines, margin_growth, turnover_days, return_leverage, era_labels
-- Per company and era: number of panel rows and the mean of five ratios,
-- rounded half to even at 4 places (means over whole multiples of 1e-4).
SELECT company_id, era, count(*) AS years,
       round_even(sum(round_even(sales_growth * 1e4, 0)) / count(sales_growth), 0) / 1e4
         AS sales_growth,
       round_even(sum(round_even(ebitda_margin * 1e4, 0)) / count(ebitda_margin), 0) / 1e4
         AS ebitda_margin,
       round_even(sum(round_even(roce * 1e4, 0)) / count(roce), 0) / 1e4 AS roce,
       round_even(sum(round_even(ccc * 1e4, 0)) / count(ccc), 0) / 1e4 AS cash_conversion_cycle,
       round_even(sum(round_even(debt_to_ebitda * 1e4, 0)) / count(debt_to_ebitda), 0) / 1e4
         AS debt_to_ebitda
FROM (SELECT m.company_id, e.era, m.sales_growth, m.ebitda_margin, r.roce,
             t.cash_conversion_cycle AS ccc, r.debt_to_ebitda
      FROM margin_growth m
      JOIN turnover_days t ON t.company_id = m.company_id AND t.year = m.year
      JOIN return_leverage r ON r.company_id = m.company_id AND r.year = m.year
      JOIN era_labels e ON e.company_id = m.company_id AND e.year = m.year) x
GROUP BY company_id, era
