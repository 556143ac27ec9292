-- uses: statement_panel, profit_lines, cost_structure, cost_share_changes
-- The cost line whose yearly change in share of sales correlates most
-- negatively (Pearson, over rows with both changes) with the yearly change in
-- EBITDA margin; the first listed line wins ties and NULL never wins.
SELECT company_id, line AS driver, corr AS driver_corr
FROM (
  SELECT company_id, line, corr,
         row_number() OVER (PARTITION BY company_id ORDER BY round(corr, 9), pos) AS rn
  FROM (
    SELECT company_id, 1 AS pos, 'raw_material_cost' AS line,
           CASE WHEN (stddev_samp(dm) FILTER (WHERE d1 IS NOT NULL) * stddev_samp(d1) FILTER (WHERE dm IS NOT NULL)) <> 0
                THEN covar_samp(dm, d1) / (stddev_samp(dm) FILTER (WHERE d1 IS NOT NULL) * stddev_samp(d1) FILTER (WHERE dm IS NOT NULL)) END AS corr
    FROM cost_share_changes GROUP BY company_id
    UNION ALL
    SELECT company_id, 2 AS pos, 'power_fuel' AS line,
           CASE WHEN (stddev_samp(dm) FILTER (WHERE d2 IS NOT NULL) * stddev_samp(d2) FILTER (WHERE dm IS NOT NULL)) <> 0
                THEN covar_samp(dm, d2) / (stddev_samp(dm) FILTER (WHERE d2 IS NOT NULL) * stddev_samp(d2) FILTER (WHERE dm IS NOT NULL)) END AS corr
    FROM cost_share_changes GROUP BY company_id
    UNION ALL
    SELECT company_id, 3 AS pos, 'other_mfr_exp' AS line,
           CASE WHEN (stddev_samp(dm) FILTER (WHERE d3 IS NOT NULL) * stddev_samp(d3) FILTER (WHERE dm IS NOT NULL)) <> 0
                THEN covar_samp(dm, d3) / (stddev_samp(dm) FILTER (WHERE d3 IS NOT NULL) * stddev_samp(d3) FILTER (WHERE dm IS NOT NULL)) END AS corr
    FROM cost_share_changes GROUP BY company_id
    UNION ALL
    SELECT company_id, 4 AS pos, 'employee_cost' AS line,
           CASE WHEN (stddev_samp(dm) FILTER (WHERE d4 IS NOT NULL) * stddev_samp(d4) FILTER (WHERE dm IS NOT NULL)) <> 0
                THEN covar_samp(dm, d4) / (stddev_samp(dm) FILTER (WHERE d4 IS NOT NULL) * stddev_samp(d4) FILTER (WHERE dm IS NOT NULL)) END AS corr
    FROM cost_share_changes GROUP BY company_id
    UNION ALL
    SELECT company_id, 5 AS pos, 'selling_admin' AS line,
           CASE WHEN (stddev_samp(dm) FILTER (WHERE d5 IS NOT NULL) * stddev_samp(d5) FILTER (WHERE dm IS NOT NULL)) <> 0
                THEN covar_samp(dm, d5) / (stddev_samp(dm) FILTER (WHERE d5 IS NOT NULL) * stddev_samp(d5) FILTER (WHERE dm IS NOT NULL)) END AS corr
    FROM cost_share_changes GROUP BY company_id
    UNION ALL
    SELECT company_id, 6 AS pos, 'other_expenses' AS line,
           CASE WHEN (stddev_samp(dm) FILTER (WHERE d6 IS NOT NULL) * stddev_samp(d6) FILTER (WHERE dm IS NOT NULL)) <> 0
                THEN covar_samp(dm, d6) / (stddev_samp(dm) FILTER (WHERE d6 IS NOT NULL) * stddev_samp(d6) FILTER (WHERE dm IS NOT NULL)) END AS corr
    FROM cost_share_changes GROUP BY company_id
  ) c
  WHERE corr IS NOT NULL
) r
WHERE rn = 1
