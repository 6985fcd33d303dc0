-- uses: defect_risk_score, operation_labels, distinct_operations
SELECT worker_id, n_operations, n_defective,
       score * sum(n_defective) OVER () / nullif(sum(score) OVER (), 0) AS expected_defective,
       n_defective / nullif(expected_defective, 0) AS excess_ratio
FROM (SELECT worker_id, count(*) AS n_operations, sum(defect_occurred)::BIGINT AS n_defective,
             sum(risk_score) AS score
      FROM defect_risk_score
      JOIN operation_labels USING (operation_id)
      JOIN distinct_operations USING (operation_id)
      WHERE risk_score IS NOT NULL
      GROUP BY worker_id)
