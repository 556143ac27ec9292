-- uses: statement_panel
-- Era of each company year around the shock years 2020 and 2021.
SELECT company_id, year,
       CASE WHEN year IN (2020, 2021) THEN 'COVID'
            WHEN year > 2021 THEN 'Recovery'
            ELSE 'Pre-COVID' END AS era
FROM statement_panel
