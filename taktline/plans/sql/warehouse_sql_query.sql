-- uses: vw_defect_pareto
SELECT station_type, resolution,
       count(*) AS n_defects,
       sum((rework_cost * 100)::BIGINT) / 100 AS total_rework_cost,
       sum((rework_time_minutes * 100)::BIGINT) / 100 AS total_rework_minutes
FROM vw_defect_pareto
GROUP BY ALL
