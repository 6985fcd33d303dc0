-- uses: line_operations, distinct_defects
WITH worked AS (
    SELECT station_id, station_name, station_type, full_date, year, month, month_name, date_id,
           count(*) AS n_ops, sum(actual) AS a, sum(standard) AS s, sum(downtime) AS d
    FROM line_operations
    GROUP BY ALL
), found AS (
    SELECT station_id, detected_date_id AS date_id, count(*) AS n FROM distinct_defects GROUP BY ALL
)
SELECT station_id, station_name, station_type, full_date, year, month, month_name, n_ops,
       coalesce(n, 0) AS n_defects,
       round(10000 * a / nullif(a + d, 0))::BIGINT / 10000 AS availability,
       round(10000 * s / nullif(a, 0))::BIGINT / 10000 AS performance,
       round(10000 * (n_ops - n_defects) / n_ops)::BIGINT / 10000 AS quality,
       round(10000 * s * (n_ops - n_defects) / nullif((a + d) * n_ops * abs(sign(a)), 0))::BIGINT
           / 10000 AS oee
FROM worked LEFT JOIN found USING (station_id, date_id)
