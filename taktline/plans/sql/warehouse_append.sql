-- uses: operation_lines
WITH lines AS (
    SELECT file_id, line_no, is_malformed, is_valid,
           operation_id IN (SELECT operation_id FROM fact_station_operation)
               OR row_number() OVER (
                   PARTITION BY operation_id ORDER BY delivered_at, file_id, line_no) > 1
               AS is_duplicate,
           unit_id NOT IN (SELECT unit_id FROM fact_production_unit)
               OR station_id NOT IN (SELECT station_id FROM dim_workstation)
               OR worker_id NOT IN (SELECT worker_id FROM dim_worker) AS is_orphan
    FROM operation_lines
)
SELECT file_id,
       count(line_no) AS n_lines,
       CASE WHEN n_lines = 0 THEN 'empty'
            WHEN bool_or(is_malformed) THEN 'malformed'
            WHEN NOT bool_and(is_valid) THEN 'invalid'
            WHEN bool_or(is_duplicate) THEN 'duplicate'
            WHEN bool_or(is_orphan) THEN 'orphan'
            ELSE 'loaded' END AS status,
       if(status = 'loaded', n_lines, 0) AS n_appended
FROM raw_csv_file LEFT JOIN lines USING (file_id)
WHERE table_name = 'fact_station_operation'
GROUP BY file_id
