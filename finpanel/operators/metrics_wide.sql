-- uses: metrics_long
-- One row per company and metric, one column per year 2012-2026 holding the
-- mean of that year's non-NULL values.
SELECT company_id, metric,
       avg(CASE WHEN year = 2012 THEN value END) AS y2012,
       avg(CASE WHEN year = 2013 THEN value END) AS y2013,
       avg(CASE WHEN year = 2014 THEN value END) AS y2014,
       avg(CASE WHEN year = 2015 THEN value END) AS y2015,
       avg(CASE WHEN year = 2016 THEN value END) AS y2016,
       avg(CASE WHEN year = 2017 THEN value END) AS y2017,
       avg(CASE WHEN year = 2018 THEN value END) AS y2018,
       avg(CASE WHEN year = 2019 THEN value END) AS y2019,
       avg(CASE WHEN year = 2020 THEN value END) AS y2020,
       avg(CASE WHEN year = 2021 THEN value END) AS y2021,
       avg(CASE WHEN year = 2022 THEN value END) AS y2022,
       avg(CASE WHEN year = 2023 THEN value END) AS y2023,
       avg(CASE WHEN year = 2024 THEN value END) AS y2024,
       avg(CASE WHEN year = 2025 THEN value END) AS y2025,
       avg(CASE WHEN year = 2026 THEN value END) AS y2026
FROM metrics_long
GROUP BY company_id, metric
