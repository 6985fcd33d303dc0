-- uses: labor_time_report
SELECT station_name, avg_actual_cycle_time, avg_standard_cycle_time, variance_pct,
       total_downtime_events
FROM labor_time_report
ORDER BY variance_pct DESC NULLS LAST, station_name, station_id
LIMIT 5
