-- uses: distinct_operations
SELECT operation_id, skill_level,
       expected / 100 AS expected_minutes,
       (actual - expected) / 100 AS gap_minutes
FROM (SELECT *,
             CASE skill_level WHEN 'Junior' THEN 115 WHEN 'Mid' THEN 100 WHEN 'Senior' THEN 90 END
                 AS percent,
             round_even(standard * percent / 100, 0) AS expected
      FROM distinct_operations LEFT JOIN dim_worker USING (worker_id))
