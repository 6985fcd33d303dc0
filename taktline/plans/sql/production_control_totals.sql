-- uses: distinct_orders, distinct_units, distinct_operations, distinct_defects, distinct_usage
SELECT n_orders, planned_units, n_units, n_operations, n_downtime_events,
       100 * n_downtime_events / nullif(n_operations, 0) AS downtime_pct,
       n_defects,
       100 * n_defects / nullif(n_operations, 0) AS defect_pct,
       n_usage_rows, material_spend
FROM (SELECT (SELECT count(*) FROM distinct_orders) AS n_orders,
             (SELECT coalesce(sum(planned_quantity), 0) FROM distinct_orders)::BIGINT
                 AS planned_units,
             (SELECT count(*) FROM distinct_units) AS n_units,
             (SELECT count(*) FROM distinct_operations) AS n_operations,
             (SELECT count(*) FROM distinct_operations WHERE downtime > 0) AS n_downtime_events,
             (SELECT count(*) FROM distinct_defects) AS n_defects,
             (SELECT count(*) FROM distinct_usage) AS n_usage_rows,
             (SELECT coalesce(sum(cents), 0) / 100 FROM distinct_usage) AS material_spend)
