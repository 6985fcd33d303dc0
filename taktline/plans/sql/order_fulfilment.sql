-- uses: distinct_orders, finalized_units, calendar
SELECT o.order_id, planned_quantity,
       count(unit_id) AS n_released,
       count(*) FILTER (is_final) AS n_finished,
       count(*) FILTER (is_final AND final_qc_status = 'Pass') AS n_passed,
       coalesce(sum(total_cents) FILTER (is_final), 0) / 100 AS total_cost,
       (max(end_date) FILTER (is_final) - c.full_date)::INT AS lead_days,
       CASE WHEN coalesce(planned_quantity, 0) <= 0 THEN 'invalid'
            WHEN n_released = 0 THEN 'not_started'
            WHEN n_finished < planned_quantity THEN 'short'
            WHEN n_finished > planned_quantity THEN 'over'
            ELSE 'complete' END AS fulfilment
FROM distinct_orders o
LEFT JOIN finalized_units u ON u.order_id = o.order_id
LEFT JOIN calendar c ON c.date_id = order_date_id
GROUP BY o.order_id, planned_quantity, c.full_date
