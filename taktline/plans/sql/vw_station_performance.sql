-- uses: line_operations
SELECT station_id, station_name, station_type, station_sequence_order,
       full_date, year, month, month_name, is_weekend,
       count(*) AS n_operations,
       round(sum(actual) / count(actual)) / 100 AS avg_actual_cycle_time,
       round(sum(standard) / count(standard)) / 100 AS avg_standard_cycle_time,
       round(sum(actual - standard) / count(actual - standard))::BIGINT / 100
           AS avg_variance_minutes,
       round(sum(downtime) / 10) / 10 AS total_downtime_minutes,
       count(*) FILTER (downtime > 0) AS n_downtime_events
FROM line_operations
GROUP BY ALL
