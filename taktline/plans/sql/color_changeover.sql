-- uses: distinct_operations, distinct_units
SELECT operation_id, station_id, unit_id, color_name,
       lag(color_name) OVER (PARTITION BY station_id ORDER BY unit_id, operation_id)
           AS prev_color_name,
       coalesce(color_name <> prev_color_name, false) AS color_changed
FROM distinct_operations JOIN distinct_units USING (unit_id)
WHERE station_id IS NOT NULL
