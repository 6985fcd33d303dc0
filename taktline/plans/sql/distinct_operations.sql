-- Minutes are also given as whole hundredths.
SELECT DISTINCT *,
       (actual_cycle_time_minutes * 100)::BIGINT AS actual,
       (standard_cycle_time_minutes * 100)::BIGINT AS standard,
       (downtime_minutes * 100)::BIGINT AS downtime
FROM fact_station_operation
