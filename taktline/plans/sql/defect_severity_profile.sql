-- uses: distinct_defects
WITH weights AS (
    SELECT defect_id,
           CASE WHEN station_type IN ('Welding', 'Quality Check') THEN 'dimensional'
                WHEN station_type IN ('Painting', 'Exterior Trim') THEN 'cosmetic'
                WHEN station_type IN ('Chassis Assembly', 'Interior Assembly', 'Final Assembly')
                    THEN 'assembly'
                WHEN station_type = 'Electrical Assembly' THEN 'electrical'
                WHEN station_type IN ('Powertrain Assembly', 'Safety Systems') THEN 'functional'
           END AS expected_type,
           coalesce((complexity_score - 1) / 9 * 0.25, 0) AS s,
           if(expected_type = 'functional', 0.05, 0) AS f,
           greatest(greatest(0.74 - s, 0.05) - f, 0.05) AS minor,
           0.21 + 0.7 * s AS major,
           0.05 + 0.3 * s + f AS critical,
           minor + major + critical AS total
    FROM distinct_defects
    LEFT JOIN dim_workstation USING (station_id)
    LEFT JOIN dim_part USING (part_id)
)
SELECT defect_id, expected_type,
       minor / total AS p_minor, major / total AS p_major, critical / total AS p_critical
FROM weights
