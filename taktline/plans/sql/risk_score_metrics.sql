-- uses: risk_score_curve
WITH steps AS (
    SELECT *,
           recall - lag(recall, 1, 0) OVER falling AS recall_gain,
           false_positive_rate - lag(false_positive_rate, 1, 0) OVER falling AS width,
           max(true_positives) OVER () - true_positives AS missed,
           max(false_positives) OVER () - false_positives AS cleared,
           row_number() OVER (ORDER BY f1 DESC, threshold) = 1 AS is_best
    FROM risk_score_curve
    WHERE recall IS NOT NULL AND false_positive_rate IS NOT NULL
    WINDOW falling AS (ORDER BY threshold DESC)
)
SELECT sum(width * (recall - recall_gain / 2)) AS roc_auc,
       sum(recall_gain * "precision") AS pr_auc,
       coalesce(arg_min("precision", threshold) FILTER (threshold >= 0.5), min(0))
           AS precision_at_0_5,
       max(if(threshold >= 0.5, recall, 0)) AS recall_at_0_5,
       max(threshold) FILTER (is_best) AS best_threshold,
       max("precision") FILTER (is_best) AS precision_at_best_f1,
       max(recall) FILTER (is_best) AS recall_at_best_f1,
       max(f1) AS f1_at_best_threshold,
       max((true_positives + cleared) / (true_positives + false_positives + missed + cleared))
           FILTER (is_best) AS accuracy_at_best_threshold,
       max(true_positives) FILTER (is_best) AS tp,
       max(false_positives) FILTER (is_best) AS fp,
       max(missed) FILTER (is_best) AS fn,
       max(cleared) FILTER (is_best) AS tn
FROM steps
