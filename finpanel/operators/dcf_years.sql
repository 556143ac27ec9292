-- uses: valuation_inputs
-- The five-year forecast of each company and scenario as one wide row:
-- growth fades from the scenario growth to terminal growth, NWC keeps its
-- anchor share of sales, tax applies to positive EBIT, cash flows are
-- discounted at year end.  Rates are percentages turned into fractions.
SELECT *, nopat5 + depreciation5 - capex5 - d_nwc5 AS fcff5
FROM (
SELECT *, ebit5 - tax5 AS nopat5, nwc5 - nwc4 AS d_nwc5
FROM (
SELECT *, CASE WHEN ebit5 > 0 THEN ebit5 WHEN ebit5 IS NOT NULL THEN 0.0 END * taxr AS tax5
FROM (
SELECT *, ebitda5 - depreciation5 AS ebit5
FROM (
SELECT *, sales5 * m AS ebitda5, sales5 * dep AS depreciation5,
       sales5 * capexr AS capex5,
       CASE WHEN sales0 <> 0 THEN sales5 * nwc0 / sales0 END AS nwc5,
       1.0 / pow(1 + w, 5.0) AS discount_factor5
FROM (
SELECT *, sales4 * (1 + growth5) AS sales5
FROM (
SELECT *, g - (g - g_t) * 4.0 / 4.0 AS growth5
FROM (
SELECT *, nopat4 + depreciation4 - capex4 - d_nwc4 AS fcff4
FROM (
SELECT *, ebit4 - tax4 AS nopat4, nwc4 - nwc3 AS d_nwc4
FROM (
SELECT *, CASE WHEN ebit4 > 0 THEN ebit4 WHEN ebit4 IS NOT NULL THEN 0.0 END * taxr AS tax4
FROM (
SELECT *, ebitda4 - depreciation4 AS ebit4
FROM (
SELECT *, sales4 * m AS ebitda4, sales4 * dep AS depreciation4,
       sales4 * capexr AS capex4,
       CASE WHEN sales0 <> 0 THEN sales4 * nwc0 / sales0 END AS nwc4,
       1.0 / pow(1 + w, 4.0) AS discount_factor4
FROM (
SELECT *, sales3 * (1 + growth4) AS sales4
FROM (
SELECT *, g - (g - g_t) * 3.0 / 4.0 AS growth4
FROM (
SELECT *, nopat3 + depreciation3 - capex3 - d_nwc3 AS fcff3
FROM (
SELECT *, ebit3 - tax3 AS nopat3, nwc3 - nwc2 AS d_nwc3
FROM (
SELECT *, CASE WHEN ebit3 > 0 THEN ebit3 WHEN ebit3 IS NOT NULL THEN 0.0 END * taxr AS tax3
FROM (
SELECT *, ebitda3 - depreciation3 AS ebit3
FROM (
SELECT *, sales3 * m AS ebitda3, sales3 * dep AS depreciation3,
       sales3 * capexr AS capex3,
       CASE WHEN sales0 <> 0 THEN sales3 * nwc0 / sales0 END AS nwc3,
       1.0 / pow(1 + w, 3.0) AS discount_factor3
FROM (
SELECT *, sales2 * (1 + growth3) AS sales3
FROM (
SELECT *, g - (g - g_t) * 2.0 / 4.0 AS growth3
FROM (
SELECT *, nopat2 + depreciation2 - capex2 - d_nwc2 AS fcff2
FROM (
SELECT *, ebit2 - tax2 AS nopat2, nwc2 - nwc1 AS d_nwc2
FROM (
SELECT *, CASE WHEN ebit2 > 0 THEN ebit2 WHEN ebit2 IS NOT NULL THEN 0.0 END * taxr AS tax2
FROM (
SELECT *, ebitda2 - depreciation2 AS ebit2
FROM (
SELECT *, sales2 * m AS ebitda2, sales2 * dep AS depreciation2,
       sales2 * capexr AS capex2,
       CASE WHEN sales0 <> 0 THEN sales2 * nwc0 / sales0 END AS nwc2,
       1.0 / pow(1 + w, 2.0) AS discount_factor2
FROM (
SELECT *, sales1 * (1 + growth2) AS sales2
FROM (
SELECT *, g - (g - g_t) * 1.0 / 4.0 AS growth2
FROM (
SELECT *, nopat1 + depreciation1 - capex1 - d_nwc1 AS fcff1
FROM (
SELECT *, ebit1 - tax1 AS nopat1, nwc1 - nwc0 AS d_nwc1
FROM (
SELECT *, CASE WHEN ebit1 > 0 THEN ebit1 WHEN ebit1 IS NOT NULL THEN 0.0 END * taxr AS tax1
FROM (
SELECT *, ebitda1 - depreciation1 AS ebit1
FROM (
SELECT *, sales1 * m AS ebitda1, sales1 * dep AS depreciation1,
       sales1 * capexr AS capex1,
       CASE WHEN sales0 <> 0 THEN sales1 * nwc0 / sales0 END AS nwc1,
       1.0 / pow(1 + w, 1.0) AS discount_factor1
FROM (
SELECT *, sales0 * (1 + growth1) AS sales1
FROM (
SELECT *, g - (g - g_t) * 0.0 / 4.0 AS growth1
FROM (
SELECT company_id, scenario, anchor_year, wacc AS wacc_pct, tg AS tg_pct,
       sales0, nwc0, debt0, cash0, shares0,
       wacc / 100 AS w, tg / 100 AS g_t, dep_pct / 100 AS dep, capex_pct / 100 AS capexr,
       tax_rate / 100 AS taxr, g / 100 AS g, m / 100 AS m
FROM (SELECT *, 'bear' AS scenario, growth_bear AS g, margin_bear AS m FROM valuation_inputs
      UNION ALL
      SELECT *, 'base', growth_base, margin_base FROM valuation_inputs
      UNION ALL
      SELECT *, 'bull', growth_bull, margin_bull FROM valuation_inputs) s
) y1a
) y1b
) y1c
) y1d
) y1e
) y1f
) y1g
) y2a
) y2b
) y2c
) y2d
) y2e
) y2f
) y2g
) y3a
) y3b
) y3c
) y3d
) y3e
) y3f
) y3g
) y4a
) y4b
) y4c
) y4d
) y4e
) y4f
) y4g
) y5a
) y5b
) y5c
) y5d
) y5e
) y5f
) y5g
