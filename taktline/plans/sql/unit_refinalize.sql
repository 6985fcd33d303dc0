-- uses: finalized_units, operation_corrections_merge, defect_corrections_merge
-- Recomputes every car from the merged tables.
WITH worked AS (
    SELECT unit_id,
           coalesce(sum((actual_cycle_time_minutes * 100)::BIGINT * (hourly_wage * 100)::BIGINT), 0)
               AS new_labor,
           sum(((actual_cycle_time_minutes + downtime_minutes) * 100)::BIGINT) AS elapsed
    FROM operation_corrections_merge LEFT JOIN dim_worker USING (worker_id)
    GROUP BY unit_id
), found AS (
    SELECT unit_id, sum((rework_cost * 100)::BIGINT) AS new_rework, list(resolution) AS resolutions
    FROM defect_corrections_merge
    GROUP BY unit_id
)
SELECT unit_id,
       total_cost AS old_total_cost,
       round_even(((material_cents + coalesce(new_rework, 0)) * 2400 + new_labor) / 2400, 0) / 100
           AS new_total_cost,
       final_qc_status AS old_qc_status,
       CASE WHEN list_contains(resolutions, 'scrap') THEN 'Fail'
            WHEN list_contains(resolutions, 'rework') THEN 'Rework'
            ELSE 'Pass' END AS new_qc_status,
       strftime(end_date, '%Y%m%d')::INT AS old_end_date_id,
       strftime(start_date + least(greatest(ceil(elapsed / 48000) - 1, 0),
                                   DATE '2026-07-31' - start_date)::INT, '%Y%m%d')::INT
           AS new_end_date_id
FROM finalized_units LEFT JOIN worked USING (unit_id) LEFT JOIN found USING (unit_id)
WHERE old_total_cost IS DISTINCT FROM new_total_cost
   OR old_qc_status <> new_qc_status
   OR old_end_date_id IS DISTINCT FROM new_end_date_id
