-- uses: operation_context
SELECT operation_id,
       CASE WHEN product < 0 THEN 0 WHEN product > 0.15 THEN 0.15 ELSE product END AS risk_score
FROM (SELECT operation_id,
             0.003::DOUBLE
             * CASE skill_level
                   WHEN 'Junior' THEN 1.6 WHEN 'Mid' THEN 1.0 WHEN 'Senior' THEN 0.6 END
             * CASE shift_name
                   WHEN 'Morning' THEN 0.9 WHEN 'Evening' THEN 1.0 WHEN 'Night' THEN 1.25 END
             * if(downtime_minutes > 0, 2, 1)
             * if(station_type = 'Quality Check', 0.2, 1)
             * if(reliability_score IS NULL, 1,
                  (1 + 1.5 * (100 - reliability_score) / 100)
                  * (1 + 0.8 * (part_complexity_score - 1) / 9)) AS product
      FROM operation_context)
