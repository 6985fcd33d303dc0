-- uses: distinct_operations, calendar
SELECT received_at::DATE AS received_date,
       count(*) FILTER (is_valid) AS n_accepted,
       count(*) FILTER (is_valid IS NOT TRUE) AS n_quarantined,
       count(*) FILTER (is_valid AND received_at::DATE - full_date > 1) AS n_late
FROM (SELECT *,
             unit_id IS NOT NULL AND station_id IS NOT NULL AND worker_id IS NOT NULL
             AND shift_name IN ('Morning', 'Evening', 'Night') AND full_date IS NOT NULL
             AND actual >= 0 AND standard > 0 AND downtime >= 0
             AND (downtime_reason IS NULL
                  OR downtime_reason IN ('Machine Failure', 'Material Shortage', 'Changeover'))
                 AS is_valid
      FROM distinct_operations LEFT JOIN calendar USING (date_id))
GROUP BY 1
