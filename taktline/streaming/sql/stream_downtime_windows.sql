-- uses: line_operations
SELECT station_id, full_date - days_back::INT AS period_start,
       count(*) AS n_operations,
       count(*) FILTER (downtime > 0) AS n_stops,
       coalesce(sum(downtime), 0) / 100 AS total_downtime_minutes,
       coalesce(sum(actual), 0) / 100 AS total_actual_minutes,
       coalesce(sum(actual), 0) / nullif(coalesce(sum(actual), 0) + coalesce(sum(downtime), 0), 0)
           AS availability
FROM (SELECT *, unnest(range(7)) AS days_back FROM line_operations)
GROUP BY 1, 2
