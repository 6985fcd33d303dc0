-- uses: risk_one_hot, distinct_operations
WITH cells AS (
    SELECT operation_id, coalesce(date_id < 20260301, false) AS is_train,
           generate_subscripts(features, 1) AS place, unnest(features) AS value
    FROM risk_one_hot JOIN distinct_operations USING (operation_id)
), scales AS (
    SELECT place, favg(value) AS mean,
           if(min(value) = max(value), 1, stddev_pop(value)) AS deviation
    FROM cells
    WHERE is_train
    GROUP BY place
)
SELECT operation_id, is_train,
       list((value - mean) / deviation ORDER BY place) FILTER (mean IS NOT NULL) AS scaled_features
FROM cells LEFT JOIN scales USING (place)
GROUP BY operation_id, is_train
