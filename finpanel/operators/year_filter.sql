-- uses: profit_lines
-- Panel rows outside the shock years 2020 and 2021.
SELECT company_id, year, sales, ebitda, net_profit
FROM profit_lines
WHERE year NOT IN (2020, 2021)
