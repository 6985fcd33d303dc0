-- uses: distinct_operations
SELECT skill_level, station_type,
       count(*) AS n_operations,
       round(sum(actual) / count(actual)) / 100 AS avg_actual_cycle_time,
       round(sum(standard) / count(standard)) / 100 AS avg_standard_cycle_time,
       round(sum(actual - standard) / count(actual - standard))::BIGINT / 100
           AS avg_variance_minutes
FROM distinct_operations JOIN dim_worker USING (worker_id) JOIN dim_workstation USING (station_id)
GROUP BY ALL
