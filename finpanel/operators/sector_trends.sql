-- uses: statement_panel, profit_lines, turnover_days
-- Sums over each sector's companies per year; growth over those with sales in both calendar years.
SELECT s.sector_code, p.year, count(*) AS n_companies, sum(p.sales) AS sales,
       100 * (sum(p.sales) FILTER (b.sales IS NOT NULL) / nullif(sum(b.sales) FILTER (p.sales IS NOT NULL), 0) - 1) AS sales_growth,
       100 * sum(p.ebitda) FILTER (p.sales IS NOT NULL) / nullif(sum(p.sales) FILTER (p.ebitda IS NOT NULL), 0) AS ebitda_margin,
       100 * sum(p.ebit) FILTER (t.capital_employed IS NOT NULL)
         / nullif(sum(t.capital_employed) FILTER (p.ebit IS NOT NULL), 0) AS roce,
       100 * max(p.sales) / nullif(sum(p.sales), 0) AS top_share
FROM profit_lines p
JOIN turnover_days t ON t.company_id = p.company_id AND t.year = p.year
LEFT JOIN profit_lines b ON b.company_id = p.company_id AND b.year = p.year - 1
JOIN companies c ON c.company_id = p.company_id
JOIN sectors s ON s.sector_code = upper(trim(c.sector_code))
GROUP BY s.sector_code, p.year
