-- uses: defect_risk_score, operation_labels
WITH levels AS (
    SELECT round(risk_score, 12) AS threshold,
           sum(defect_occurred) AS positives, sum(1 - defect_occurred) AS negatives
    FROM defect_risk_score JOIN operation_labels USING (operation_id)
    WHERE risk_score IS NOT NULL
    GROUP BY 1
)
SELECT threshold,
       (sum(positives) OVER (ORDER BY threshold DESC))::BIGINT AS true_positives,
       (sum(negatives) OVER (ORDER BY threshold DESC))::BIGINT AS false_positives,
       true_positives / (true_positives + false_positives) AS "precision",
       true_positives / nullif(sum(positives) OVER (), 0) AS recall,
       false_positives / nullif(sum(negatives) OVER (), 0) AS false_positive_rate,
       2 * true_positives / (true_positives + false_positives + sum(positives) OVER ()) AS f1
FROM levels
