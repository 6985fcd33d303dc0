-- uses: vw_defect_pareto, distinct_operations, calendar
WITH found AS (
    SELECT year, month, month_name, count(*) AS n_defects,
           sum((rework_cost * 100)::BIGINT) / 100 AS total_rework_cost
    FROM vw_defect_pareto
    GROUP BY ALL
), worked AS (
    SELECT year, month, count(*) AS n_operations
    FROM distinct_operations JOIN calendar USING (date_id)
    GROUP BY ALL
)
SELECT *, round_even(100000 * n_defects / n_operations, 0) / 1000 AS defect_rate_pct
FROM found LEFT JOIN worked USING (year, month)
