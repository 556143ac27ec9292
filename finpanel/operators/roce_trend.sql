-- uses: roce_changes
-- ROCE change classified with a three-point band.
SELECT company_id, year, roce, roce_change_pp,
       CASE WHEN roce_change_pp > 3 THEN 'improving'
            WHEN roce_change_pp < -3 THEN 'declining'
            ELSE 'stable' END AS trend
FROM roce_changes
