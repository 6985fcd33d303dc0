-- uses: distinct_defects
SELECT unit_id,
       coalesce(sum(cents), 0) / 100 AS total_rework_cost,
       ['Pass', 'Rework', 'Fail'][
           max(CASE resolution WHEN 'scrap' THEN 3 WHEN 'rework' THEN 2 ELSE 1 END)
       ] AS final_qc_status
FROM distinct_defects
WHERE unit_id IS NOT NULL
GROUP BY unit_id
