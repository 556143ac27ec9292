-- uses: valuation_inputs
-- Swing of the base value per share when WACC, terminal growth, growth or
-- margin moves one point up and down (a raised terminal growth capped one
-- point below WACC; NULL when WACC does not exceed terminal growth), ranked
-- by swing, ties in that driver order, NULL swings last.
SELECT company_id, driver, base_value, value_up, value_down, swing,
       round_even(CASE WHEN abs(base_value) <> 0 THEN swing / abs(base_value) END * 100 * 1e1, 0)
         / 1e1 AS swing_pct,
       CASE WHEN value_up > value_down THEN 'increases_value' ELSE 'decreases_value' END
         AS direction,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY swing DESC NULLS LAST, pos)
            AS INTEGER) AS rank
FROM (SELECT *, round_even(abs(value_up - value_down) * 1e2, 0) / 1e2 AS swing
      FROM (
  WITH vals AS (
    SELECT company_id, max(CASE WHEN case_name = 'base' THEN v END) AS base_value,
         max(CASE WHEN case_name = 'wacc_up' THEN v END) AS wacc_up,
         max(CASE WHEN case_name = 'wacc_down' THEN v END) AS wacc_down,
         max(CASE WHEN case_name = 'tg_up' THEN v END) AS tg_up,
         max(CASE WHEN case_name = 'tg_down' THEN v END) AS tg_down,
         max(CASE WHEN case_name = 'growth_up' THEN v END) AS growth_up,
         max(CASE WHEN case_name = 'growth_down' THEN v END) AS growth_down,
         max(CASE WHEN case_name = 'margin_up' THEN v END) AS margin_up,
         max(CASE WHEN case_name = 'margin_down' THEN v END) AS margin_down
    FROM (SELECT company_id, case_name,
                 CASE WHEN w_bp > t_bp THEN round_even(value_per_share * 1e2, 0) / 1e2 END AS v
          FROM (
SELECT *, CASE WHEN shares0 <> 0 THEN equity_value * 1e7 / shares0 END AS value_per_share
FROM (
SELECT *, pv_fcff + terminal_value * discount_factor5 - (debt0 - cash0) AS equity_value
FROM (
SELECT *, ((((fcff1 * discount_factor1) + fcff2 * discount_factor2) + fcff3 * discount_factor3) + fcff4 * discount_factor4) + fcff5 * discount_factor5 AS pv_fcff,
       CASE WHEN wacc_pct > tg_pct THEN fcff5 * (1 + g_t) / (w - g_t) END AS terminal_value
FROM (
SELECT *, nopat5 + depreciation5 - capex5 - d_nwc5 AS fcff5
FROM (
SELECT *, ebit5 - tax5 AS nopat5, nwc5 - nwc4 AS d_nwc5
FROM (
SELECT *, CASE WHEN ebit5 > 0 THEN ebit5 WHEN ebit5 IS NOT NULL THEN 0.0 END * taxr AS tax5
FROM (
SELECT *, ebitda5 - depreciation5 AS ebit5
FROM (
SELECT *, sales5 * m AS ebitda5, sales5 * dep AS depreciation5, sales5 * capexr AS capex5,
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
SELECT *, sales4 * m AS ebitda4, sales4 * dep AS depreciation4, sales4 * capexr AS capex4,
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
SELECT *, sales3 * m AS ebitda3, sales3 * dep AS depreciation3, sales3 * capexr AS capex3,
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
SELECT *, sales2 * m AS ebitda2, sales2 * dep AS depreciation2, sales2 * capexr AS capex2,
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
SELECT *, sales1 * m AS ebitda1, sales1 * dep AS depreciation1, sales1 * capexr AS capex1,
       CASE WHEN sales0 <> 0 THEN sales1 * nwc0 / sales0 END AS nwc1,
       1.0 / pow(1 + w, 1.0) AS discount_factor1
FROM (
SELECT *, sales0 * (1 + growth1) AS sales1
FROM (
SELECT *, g - (g - g_t) * 0.0 / 4.0 AS growth1
FROM (
SELECT *, wacc_pct / 100 AS w, tg_pct / 100 AS g_t, dep_pct / 100 AS dep,
       capex_pct / 100 AS capexr, tax_pct / 100 AS taxr, g_pct / 100 AS g, m_pct / 100 AS m
FROM (SELECT *, w_bp / 100.0 AS wacc_pct, t_bp / 100.0 AS tg_pct, g_bp / 100.0 AS g_pct,
        m_bp / 100.0 AS m_pct
 FROM (WITH bp AS (SELECT *, round_even(wacc * 100, 0) AS w,
                          round_even(tg * 100, 0) AS t,
                          round_even(growth_base * 100, 0) AS g,
                          round_even(margin_base * 100, 0) AS m
                   FROM valuation_inputs)
       SELECT company_id, 'base' AS case_name, w AS w_bp, t AS t_bp, g AS g_bp, m AS m_bp, sales0, nwc0, debt0, cash0, shares0, dep_pct, capex_pct, tax_rate AS tax_pct FROM bp
       UNION ALL
       SELECT company_id, 'wacc_up' AS case_name, w + 100 AS w_bp, t AS t_bp, g AS g_bp, m AS m_bp, sales0, nwc0, debt0, cash0, shares0, dep_pct, capex_pct, tax_rate AS tax_pct FROM bp
       UNION ALL
       SELECT company_id, 'wacc_down' AS case_name, w - 100 AS w_bp, t AS t_bp, g AS g_bp, m AS m_bp, sales0, nwc0, debt0, cash0, shares0, dep_pct, capex_pct, tax_rate AS tax_pct FROM bp
       UNION ALL
       SELECT company_id, 'tg_up' AS case_name, w AS w_bp, least(t + 100, w - 100) AS t_bp, g AS g_bp, m AS m_bp, sales0, nwc0, debt0, cash0, shares0, dep_pct, capex_pct, tax_rate AS tax_pct FROM bp
       UNION ALL
       SELECT company_id, 'tg_down' AS case_name, w AS w_bp, t - 100 AS t_bp, g AS g_bp, m AS m_bp, sales0, nwc0, debt0, cash0, shares0, dep_pct, capex_pct, tax_rate AS tax_pct FROM bp
       UNION ALL
       SELECT company_id, 'growth_up' AS case_name, w AS w_bp, t AS t_bp, g + 100 AS g_bp, m AS m_bp, sales0, nwc0, debt0, cash0, shares0, dep_pct, capex_pct, tax_rate AS tax_pct FROM bp
       UNION ALL
       SELECT company_id, 'growth_down' AS case_name, w AS w_bp, t AS t_bp, g - 100 AS g_bp, m AS m_bp, sales0, nwc0, debt0, cash0, shares0, dep_pct, capex_pct, tax_rate AS tax_pct FROM bp
       UNION ALL
       SELECT company_id, 'margin_up' AS case_name, w AS w_bp, t AS t_bp, g AS g_bp, m + 100 AS m_bp, sales0, nwc0, debt0, cash0, shares0, dep_pct, capex_pct, tax_rate AS tax_pct FROM bp
       UNION ALL
       SELECT company_id, 'margin_down' AS case_name, w AS w_bp, t AS t_bp, g AS g_bp, m - 100 AS m_bp, sales0, nwc0, debt0, cash0, shares0, dep_pct, capex_pct, tax_rate AS tax_pct FROM bp) c) cases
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
) v1
) v2
) v3
          ) x) y
    GROUP BY company_id)
    SELECT company_id, 'wacc' AS driver, 0 AS pos, base_value, wacc_up AS value_up, wacc_down AS value_down FROM vals
    UNION ALL
    SELECT company_id, 'tg' AS driver, 1 AS pos, base_value, tg_up AS value_up, tg_down AS value_down FROM vals
    UNION ALL
    SELECT company_id, 'growth' AS driver, 2 AS pos, base_value, growth_up AS value_up, growth_down AS value_down FROM vals
    UNION ALL
    SELECT company_id, 'margin' AS driver, 3 AS pos, base_value, margin_up AS value_up, margin_down AS value_down FROM vals
      ) d) s
