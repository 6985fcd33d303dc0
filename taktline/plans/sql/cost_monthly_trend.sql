-- uses: vw_cost_breakdown
SELECT year, month, month_name,
       sum(n)::BIGINT AS n_units,
       round(sum((avg_material_cost * 100)::BIGINT * n) / sum(n)) / 100 AS avg_material_cost,
       round(sum((avg_labor_cost * 100)::BIGINT * n) / sum(n)) / 100 AS avg_labor_cost,
       round(sum((avg_total_cost * 100)::BIGINT * n) / sum(n)) / 100 AS avg_total_cost,
       sum((sum_total_cost * 100)::BIGINT) / 100 AS total_spend
FROM (SELECT *, n_units AS n FROM vw_cost_breakdown)
GROUP BY ALL
