-- uses: finished_cars
SELECT model_name, segment, trim_name,
       count(*) AS n_units,
       round(sum(material_cents) / count(*)) / 100 AS avg_material_cost,
       round(sum(labor) / (2400 * count(*))) / 100 AS avg_labor_cost,
       round(sum(rework_cents) / count(*)) / 100 AS avg_rework_cost,
       round(sum(total_cents) / count(*)) / 100 AS avg_total_cost
FROM finished_cars
GROUP BY ALL
