-- uses: statement_panel, profit_lines, margin_growth, turnover_days, return_leverage
-- Per company, mean and median of five ratios already rounded to 4 places,
-- rounded again half to even.  The values are whole multiples of 1e-4, so
-- the mean is taken over those whole numbers.
SELECT company_id,
       round_even(sum(round_even(sales_growth * 1e4, 0)) / count(sales_growth), 0) / 1e4
         AS sales_growth_mean,
       round_even(quantile_cont(round_even(sales_growth * 1e4, 0), 0.5), 0) / 1e4
         AS sales_growth_median,
       round_even(sum(round_even(ebitda_margin * 1e4, 0)) / count(ebitda_margin), 0) / 1e4
         AS ebitda_margin_mean,
       round_even(quantile_cont(round_even(ebitda_margin * 1e4, 0), 0.5), 0) / 1e4
         AS ebitda_margin_median,
       round_even(sum(round_even(net_margin * 1e4, 0)) / count(net_margin), 0) / 1e4
         AS net_margin_mean,
       round_even(quantile_cont(round_even(net_margin * 1e4, 0), 0.5), 0) / 1e4
         AS net_margin_median,
       round_even(sum(round_even(debtor_turnover * 1e4, 0)) / count(debtor_turnover), 0) / 1e4
         AS debtor_turnover_mean,
       round_even(quantile_cont(round_even(debtor_turnover * 1e4, 0), 0.5), 0) / 1e4
         AS debtor_turnover_median,
       round_even(sum(round_even(roce * 1e4, 0)) / count(roce), 0) / 1e4 AS roce_mean,
       round_even(quantile_cont(round_even(roce * 1e4, 0), 0.5), 0) / 1e4 AS roce_median
FROM (SELECT m.company_id, m.sales_growth, m.ebitda_margin, m.net_margin,
             t.debtor_turnover, r.roce
      FROM margin_growth m
      JOIN turnover_days t ON t.company_id = m.company_id AND t.year = m.year
      JOIN return_leverage r ON r.company_id = m.company_id AND r.year = m.year) x
GROUP BY company_id
