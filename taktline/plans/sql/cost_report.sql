-- uses: vw_cost_breakdown
SELECT model_name, segment, trim_name,
       count(*) AS n_units,
       round(sum((avg_material_cost * 100)::BIGINT) / count(*)) / 100 AS avg_material_cost,
       round(sum((avg_labor_cost * 100)::BIGINT) / count(*)) / 100 AS avg_labor_cost,
       round(sum((avg_rework_cost * 100)::BIGINT) / count(*)) / 100 AS avg_rework_cost,
       round(sum((avg_total_cost * 100)::BIGINT) / count(*)) / 100 AS avg_total_cost
FROM vw_cost_breakdown
GROUP BY ALL
