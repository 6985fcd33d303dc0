-- uses: defect_rate_by_supplier
SELECT 'reliability_score' AS driver,
       count(reliability_score + defect_rate_per_1000_installs) AS n_parts,
       round(nullif(corr(reliability_score, defect_rate_per_1000_installs), 'NaN'), 3)
           AS correlation
FROM defect_rate_by_supplier
UNION ALL
SELECT 'complexity_score',
       count(complexity_score + defect_rate_per_1000_installs),
       round(nullif(corr(complexity_score, defect_rate_per_1000_installs), 'NaN'), 3)
FROM defect_rate_by_supplier
