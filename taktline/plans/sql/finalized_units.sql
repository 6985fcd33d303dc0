-- uses: distinct_units, unit_labor_rollup, unit_material_rollup, unit_qc_rollup, calendar
-- At a burden of 2.5, labor is a whole number of which 2,400 make a cent.
SELECT u.*, total_actual_labor_hours, total_actual_cycle_time_minutes,
       total_material_cost, total_labor_cost,
       coalesce(q.total_rework_cost, 0) AS total_rework_cost,
       coalesce(q.final_qc_status, 'Pass') AS final_qc_status,
       (total_material_cost * 100)::BIGINT AS material_cents,
       (total_labor_cost * 240000)::BIGINT AS labor,
       (coalesce(q.total_rework_cost, 0) * 100)::BIGINT AS rework_cents,
       round_even(((material_cents + rework_cents) * 2400 + labor) / 2400, 0)::BIGINT
           AS total_cents,
       total_cents / 100 AS total_cost,
       full_date AS start_date,
       full_date + least(greatest(ceil(total_actual_cycle_time_minutes / 480) - 1, 0),
                         DATE '2026-07-31' - full_date)::INT AS end_date,
       total_cents IS NOT NULL AND end_date IS NOT NULL AS is_final
FROM distinct_units u
LEFT JOIN unit_labor_rollup USING (unit_id)
LEFT JOIN unit_material_rollup USING (unit_id)
LEFT JOIN unit_qc_rollup q USING (unit_id)
LEFT JOIN calendar ON date_id = production_start_date_id
