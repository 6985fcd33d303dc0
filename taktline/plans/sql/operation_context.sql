-- uses: distinct_operations, distinct_units, station_part_lookup
WITH stations AS (
    SELECT station_id, station_type,
           if(station_type IN ('Chassis Assembly', 'Interior Assembly', 'Electrical Assembly',
                               'Exterior Trim', 'Powertrain Assembly', 'Safety Systems'),
              split_part(station_type, ' ', 1), NULL) AS part_category
    FROM dim_workstation
)
SELECT operation_id, unit_id, model_id, trim_id, skill_level, o.shift_name, station_type,
       downtime_minutes, part_category, part_id, part_complexity_score, primary_supplier_id,
       reliability_score
FROM distinct_operations o
LEFT JOIN distinct_units USING (unit_id)
LEFT JOIN dim_worker USING (worker_id)
LEFT JOIN stations USING (station_id)
LEFT JOIN station_part_lookup USING (model_id, trim_id, part_category)
LEFT JOIN dim_supplier ON supplier_id = primary_supplier_id
