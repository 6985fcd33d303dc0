-- uses: color_changeover, distinct_operations
SELECT prev_color_name, color_name,
       count(*) AS n_operations,
       count(lost) AS n_changeover_stops,
       coalesce(sum(lost), 0) / 100 AS changeover_minutes,
       changeover_minutes / n_operations AS minutes_per_operation
FROM color_changeover
JOIN dim_workstation USING (station_id)
LEFT JOIN (SELECT operation_id, downtime AS lost
           FROM distinct_operations
           WHERE downtime_reason = 'Changeover' AND downtime > 0) USING (operation_id)
WHERE station_type = 'Painting' AND prev_color_name IS NOT NULL AND color_name IS NOT NULL
GROUP BY prev_color_name, color_name
