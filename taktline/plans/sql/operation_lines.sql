-- uses: delivered_lines
SELECT file_id, line_no,
       field['operation_id']::BIGINT AS operation_id,
       field['unit_id'] AS unit_id,
       field['station_id']::BIGINT AS station_id,
       field['worker_id']::BIGINT AS worker_id,
       field['shift_name'] AS shift_name,
       field['date_id']::INT AS date_id,
       field['actual_cycle_time_minutes']::DOUBLE AS actual_cycle_time_minutes,
       field['standard_cycle_time_minutes']::DOUBLE AS standard_cycle_time_minutes,
       field['downtime_minutes']::DOUBLE AS downtime_minutes,
       field['downtime_reason'] AS downtime_reason,
       field IS NULL AS is_malformed,
       coalesce(operation_id IS NOT NULL AND unit_id IS NOT NULL AND station_id IS NOT NULL
                AND worker_id IS NOT NULL AND date_id IS NOT NULL
                AND shift_name IN ('Morning', 'Evening', 'Night')
                AND actual_cycle_time_minutes >= 0 AND standard_cycle_time_minutes > 0
                AND downtime_minutes >= 0
                AND (downtime_reason IS NULL
                     OR downtime_reason IN ('Machine Failure', 'Material Shortage', 'Changeover')),
                false) AS is_valid,
       delivered_at
FROM delivered_lines
WHERE table_name = 'fact_station_operation'
