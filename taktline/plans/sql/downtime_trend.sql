-- uses: vw_station_performance
SELECT year, month, month_name,
       sum(n_operations)::BIGINT AS n_operations,
       sum(n_downtime_events)::BIGINT AS n_downtime_events,
       sum((total_downtime_minutes * 10)::BIGINT) / 10 AS total_downtime_minutes
FROM vw_station_performance
GROUP BY ALL
