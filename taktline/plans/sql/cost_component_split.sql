-- uses: finalized_units
SELECT material / 100 AS total_material_cost,
       labor / 100 AS total_labor_cost,
       rework / 100 AS total_rework_cost,
       total / 100 AS total_cost,
       round_even(10000 * material / nullif(total, 0), 0) / 100 AS pct_material_cost,
       round_even(10000 * labor / nullif(total, 0), 0) / 100 AS pct_labor_cost,
       round_even(10000 * rework / nullif(total, 0), 0) / 100 AS pct_rework_cost
FROM (SELECT sum(material_cents) AS material, round(sum(labor) / 2400) AS labor,
             sum(rework_cents) AS rework, sum(total_cents) AS total
      FROM finalized_units
      WHERE is_final)
