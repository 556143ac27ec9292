-- uses: dcf_years
-- One row per company, scenario and forecast year.
SELECT company_id, scenario, 1 AS t, CAST(anchor_year + 1 AS INTEGER) AS year,
       growth1 AS growth, sales1 AS sales, ebitda1 AS ebitda, depreciation1 AS depreciation, capex1 AS capex, ebit1 AS ebit, tax1 AS tax, nopat1 AS nopat, nwc1 AS nwc, d_nwc1 AS d_nwc, fcff1 AS fcff, discount_factor1 AS discount_factor
FROM dcf_years
UNION ALL
SELECT company_id, scenario, 2 AS t, CAST(anchor_year + 2 AS INTEGER) AS year,
       growth2 AS growth, sales2 AS sales, ebitda2 AS ebitda, depreciation2 AS depreciation, capex2 AS capex, ebit2 AS ebit, tax2 AS tax, nopat2 AS nopat, nwc2 AS nwc, d_nwc2 AS d_nwc, fcff2 AS fcff, discount_factor2 AS discount_factor
FROM dcf_years
UNION ALL
SELECT company_id, scenario, 3 AS t, CAST(anchor_year + 3 AS INTEGER) AS year,
       growth3 AS growth, sales3 AS sales, ebitda3 AS ebitda, depreciation3 AS depreciation, capex3 AS capex, ebit3 AS ebit, tax3 AS tax, nopat3 AS nopat, nwc3 AS nwc, d_nwc3 AS d_nwc, fcff3 AS fcff, discount_factor3 AS discount_factor
FROM dcf_years
UNION ALL
SELECT company_id, scenario, 4 AS t, CAST(anchor_year + 4 AS INTEGER) AS year,
       growth4 AS growth, sales4 AS sales, ebitda4 AS ebitda, depreciation4 AS depreciation, capex4 AS capex, ebit4 AS ebit, tax4 AS tax, nopat4 AS nopat, nwc4 AS nwc, d_nwc4 AS d_nwc, fcff4 AS fcff, discount_factor4 AS discount_factor
FROM dcf_years
UNION ALL
SELECT company_id, scenario, 5 AS t, CAST(anchor_year + 5 AS INTEGER) AS year,
       growth5 AS growth, sales5 AS sales, ebitda5 AS ebitda, depreciation5 AS depreciation, capex5 AS capex, ebit5 AS ebit, tax5 AS tax, nopat5 AS nopat, nwc5 AS nwc, d_nwc5 AS d_nwc, fcff5 AS fcff, discount_factor5 AS discount_factor
FROM dcf_years
