-- uses: dcf_years
-- Present value of the forecast plus a perpetuity terminal value (NULL when
-- WACC does not exceed terminal growth), bridged to value per share in rupees.
SELECT company_id, scenario, pv_fcff, terminal_value, pv_terminal, ev, net_debt,
       ev - net_debt AS equity_value,
       CASE WHEN shares0 <> 0 THEN (ev - net_debt) * 1e7 / shares0 END AS value_per_share
FROM (SELECT *, pv_fcff + pv_terminal AS ev
      FROM (SELECT *, terminal_value * discount_factor5 AS pv_terminal
            FROM (SELECT *, ((((fcff1 * discount_factor1) + fcff2 * discount_factor2) + fcff3 * discount_factor3) + fcff4 * discount_factor4) + fcff5 * discount_factor5 AS pv_fcff,
                         CASE WHEN wacc_pct > tg_pct
                              THEN fcff5 * (1 + g_t) / (w - g_t) END AS terminal_value,
                         debt0 - cash0 AS net_debt
                  FROM dcf_years) a) b) c
