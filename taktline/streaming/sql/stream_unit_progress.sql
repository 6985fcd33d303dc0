-- uses: distinct_operations
WITH cars AS (
    SELECT unit_id, count(*) AS n_operations, list(DISTINCT station_id) AS visited,
           max(station_sequence_order) AS furthest_sequence,
           coalesce(sum(actual + downtime), 0) / 100 AS elapsed_minutes
    FROM distinct_operations JOIN dim_workstation USING (station_id)
    WHERE unit_id IS NOT NULL
    GROUP BY unit_id
)
SELECT unit_id, n_operations, len(visited)::INT AS n_stations, furthest_sequence,
       (SELECT count(*) FROM dim_workstation
        WHERE station_sequence_order < furthest_sequence AND NOT list_contains(visited, station_id)
       )::INT AS n_skipped,
       elapsed_minutes,
       len(visited) = (SELECT count(*) FROM dim_workstation) AS is_complete
FROM cars
