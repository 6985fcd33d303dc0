-- uses: finished_cars, material_usage_build, distinct_usage, distinct_operations, part_prices
SELECT model_name, year, month, count(*) AS n_units,
       sum(planned) / 100 AS planned_material_cost,
       sum(overpaid) / 100 AS price_variance,
       sum(material_cents - planned - overpaid) / 100 AS quantity_variance,
       round(sum(standard_labor) / 2400) / 100 AS standard_labor_cost,
       round(sum(labor - standard_labor) / 2400) / 100 AS time_variance,
       sum(rework_cents) / 100 AS rework_cost
FROM (SELECT *,
             (SELECT coalesce(sum((b.total_cost * 100)::BIGINT), 0)
              FROM material_usage_build b
              WHERE b.unit_id = c.unit_id) AS planned,
             (SELECT coalesce(sum((m.total_cost * 100)::BIGINT - quantity_used * price), 0)
              FROM distinct_usage m JOIN part_prices p USING (part_id)
              WHERE m.unit_id = c.unit_id AND p.full_date = c.start_date) AS overpaid,
             (SELECT coalesce(sum(standard * (hourly_wage * 100)::BIGINT), 0)
              FROM distinct_operations o JOIN dim_worker USING (worker_id)
              WHERE o.unit_id = c.unit_id) AS standard_labor
      FROM finished_cars c)
GROUP BY model_name, year, month
