-- uses: distinct_usage
SELECT unit_id, coalesce(sum(cents), 0) / 100 AS total_material_cost
FROM distinct_usage
WHERE unit_id IS NOT NULL
GROUP BY unit_id
