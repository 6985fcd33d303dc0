-- uses: distinct_defects
SELECT m.severity, m.resolution, chance::DOUBLE AS probability,
       count(defect_id) AS n_severity,
       count(defect_id) * chance::DOUBLE AS expected_defects,
       count(*) FILTER (d.resolution = m.resolution) AS actual_defects
FROM (SELECT severity, unnest(['rework', 'accepted_with_deviation', 'scrap']) AS resolution,
             unnest(chances) AS chance
      FROM (VALUES ('minor', [0.90, 0.10, 0.00]),
                   ('major', [0.87, 0.05, 0.08]),
                   ('critical', [0.65, 0.05, 0.30])) AS mix(severity, chances)) m
LEFT JOIN distinct_defects d ON d.severity = m.severity
GROUP BY m.severity, m.resolution, chance
