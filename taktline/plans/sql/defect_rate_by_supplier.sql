-- uses: distinct_defects, distinct_usage
SELECT part_id, part_name, part_category, supplier_name, reliability_score, complexity_score,
       n_installations, n_defects,
       round_even(100000 * n_defects / n_installations, 0) / 100 AS defect_rate_per_1000_installs
FROM (SELECT part_id, count(*) AS n_defects FROM distinct_defects GROUP BY ALL)
LEFT JOIN (SELECT part_id, count(*) AS n_installations FROM distinct_usage GROUP BY ALL)
    USING (part_id)
LEFT JOIN (SELECT * FROM dim_part JOIN dim_supplier ON supplier_id = primary_supplier_id)
    USING (part_id)
WHERE part_id IS NOT NULL
