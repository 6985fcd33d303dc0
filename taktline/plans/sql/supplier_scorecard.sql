-- uses: distinct_usage
WITH fitted AS (
    SELECT u.*, primary_supplier_id,
           EXISTS (SELECT 1 FROM fact_defect d
                   WHERE d.unit_id = u.unit_id AND d.part_id = u.part_id) AS is_defective
    FROM distinct_usage u LEFT JOIN dim_part p ON p.part_id = u.part_id
)
SELECT supplier_id, supplier_name, reliability_score,
       count(usage_id) AS n_installations,
       coalesce(sum(cents), 0) / 100 AS spend,
       count(*) FILTER (primary_supplier_id <> supplier_id) AS n_second_source,
       count(*) FILTER (is_defective) AS n_defective,
       1000 * n_defective / nullif(n_installations, 0) AS defective_per_1000
FROM dim_supplier LEFT JOIN fitted USING (supplier_id)
GROUP BY supplier_id, supplier_name, reliability_score
