-- uses: finished_cars
SELECT model_name,
       avg(total_cents) FILTER (trim_name = 'Base') / 100 AS base_cost,
       avg(total_cents) FILTER (trim_name = 'Comfort') / 100 AS comfort_cost,
       avg(total_cents) FILTER (trim_name = 'Luxury') / 100 AS luxury_cost,
       avg(total_cents) / 100 AS all_trims_cost,
       count(*) AS n_units
FROM finished_cars
GROUP BY model_name
