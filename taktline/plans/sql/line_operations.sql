-- uses: distinct_operations, calendar
-- Operations of a known station on a day of the calendar.
SELECT *
FROM distinct_operations
JOIN (SELECT * EXCLUDE (standard_cycle_time_minutes) FROM dim_workstation) USING (station_id)
JOIN calendar USING (date_id)
