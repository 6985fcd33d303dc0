-- uses: distinct_defects
-- Part and labor are counted in cents times 6,000 times the number of wages.
WITH terms AS (
    SELECT defect_id, resolution, cents,
           6000 * (SELECT count(hourly_wage) FROM dim_worker) AS per_cent,
           coalesce((unit_cost * 100)::BIGINT, 0) AS part_cents,
           rework * (SELECT sum((hourly_wage * 100)::BIGINT) FROM dim_worker) AS labor
    FROM distinct_defects LEFT JOIN dim_part USING (part_id)
)
SELECT defect_id, standard / 100 AS standard_rework_cost, (cents - standard) / 100 AS cost_gap
FROM (SELECT *,
             round_even(CASE resolution
                 WHEN 'scrap' THEN (part_cents * per_cent + labor) / per_cent
                 WHEN 'rework' THEN (part_cents * per_cent + 4 * labor) / (4 * per_cent)
                 WHEN 'accepted_with_deviation' THEN labor / (5 * per_cent)
             END, 0) AS standard
      FROM terms)
