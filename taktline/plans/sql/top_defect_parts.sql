-- uses: distinct_defects
SELECT part_name, part_category, count(*) AS n_defects, sum(cents) / 100 AS total_rework_cost
FROM distinct_defects JOIN dim_part USING (part_id)
GROUP BY ALL
ORDER BY n_defects DESC, part_name, part_category
LIMIT 5
