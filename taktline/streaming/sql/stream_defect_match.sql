-- uses: distinct_defects, distinct_operations
SELECT defect_id, d.operation_id, o.operation_id IS NOT NULL AS is_matched,
       worker_id, shift_name, downtime_minutes,
       (epoch_us(d.received_at) - epoch_us(o.received_at)) / 1000000 AS lag_seconds
FROM distinct_defects d
LEFT JOIN distinct_operations o
    ON o.operation_id = d.operation_id
    AND o.received_at BETWEEN d.received_at - INTERVAL 168 HOUR
                          AND d.received_at + INTERVAL 168 HOUR
