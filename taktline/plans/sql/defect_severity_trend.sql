-- uses: vw_defect_pareto
SELECT *, 100 * n_defects / sum(n_defects) OVER (PARTITION BY year, month) AS pct_of_month
FROM (SELECT year, month,
             if(severity IN ('minor', 'major', 'critical'), severity, 'unknown') AS severity,
             count(*) AS n_defects
      FROM vw_defect_pareto
      GROUP BY 1, 2, 3)
