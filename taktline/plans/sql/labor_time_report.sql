-- uses: vw_station_performance
WITH stations AS (
    SELECT station_id, station_name, station_type, station_sequence_order,
           count(*) AS n_days_observed,
           sum(n_operations)::BIGINT AS total_operations,
           round(sum((avg_actual_cycle_time * 100)::BIGINT * n_operations) / sum(n_operations))
               AS actual,
           round(sum((avg_standard_cycle_time * 100)::BIGINT * n_operations) / sum(n_operations))
               AS standard,
           sum((total_downtime_minutes * 10)::BIGINT) / 10 AS total_downtime_minutes,
           sum(n_downtime_events)::BIGINT AS total_downtime_events
    FROM vw_station_performance
    GROUP BY ALL
), compared AS (
    SELECT *, round_even(1000 * (actual - standard) / nullif(standard, 0), 0)::BIGINT AS tenths
    FROM stations
)
SELECT station_id, station_name, station_type, station_sequence_order,
       n_days_observed, total_operations,
       actual / 100 AS avg_actual_cycle_time,
       standard / 100 AS avg_standard_cycle_time,
       total_downtime_minutes, total_downtime_events,
       (actual - standard) / 100 AS variance_minutes,
       tenths / 10 AS variance_pct,
       coalesce(tenths > median(tenths) OVER () + stddev_samp(tenths) OVER (), false)
           AS is_bottleneck
FROM compared
