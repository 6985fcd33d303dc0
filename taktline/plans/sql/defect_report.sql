-- uses: vw_defect_pareto
SELECT *,
       (sum(n_defects) OVER (ORDER BY n_defects DESC, part_name, part_category))::BIGINT
           AS cum_defects,
       round_even(1000 * cum_defects / sum(n_defects) OVER (), 0) / 10 AS cum_pct,
       cum_pct <= 80 AS is_top_80pct_contributor
FROM (SELECT part_name, part_category, count(*) AS n_defects,
             sum((rework_cost * 100)::BIGINT) / 100 AS total_rework_cost
      FROM vw_defect_pareto
      WHERE part_name IS NOT NULL
      GROUP BY ALL)
