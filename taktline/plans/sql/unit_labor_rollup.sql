-- uses: distinct_operations
SELECT unit_id,
       coalesce(sum(actual), 0) / 6000 AS total_actual_labor_hours,
       coalesce(sum(actual + downtime), 0) / 100 AS total_actual_cycle_time_minutes,
       coalesce(sum(actual * (hourly_wage * 100)::BIGINT), 0) / 240000 AS total_labor_cost
FROM distinct_operations LEFT JOIN dim_worker USING (worker_id)
WHERE unit_id IS NOT NULL
GROUP BY unit_id
