-- uses: distinct_operations, color_changeover
SELECT operation_id,
       CASE WHEN station_type = 'Painting' THEN if(color_changed, 0.85, 0.03)
            WHEN station_type IS NOT NULL THEN 0.045
                * CASE skill_level
                      WHEN 'Junior' THEN 1.3 WHEN 'Mid' THEN 1.0 WHEN 'Senior' THEN 0.8 END
                * CASE shift_name
                      WHEN 'Morning' THEN 0.9 WHEN 'Evening' THEN 1.0 WHEN 'Night' THEN 1.15 END
       END::DOUBLE AS downtime_probability,
       downtime_probability * if(station_type = 'Painting', 14, 25) AS expected_minutes,
       CASE WHEN station_type = 'Painting' THEN 'Changeover'
            WHEN station_type IS NOT NULL THEN 'Machine Failure' END AS likely_reason
FROM distinct_operations
LEFT JOIN dim_workstation USING (station_id)
LEFT JOIN dim_worker USING (worker_id)
LEFT JOIN color_changeover USING (operation_id)
