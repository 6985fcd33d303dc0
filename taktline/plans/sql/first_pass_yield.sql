-- uses: finished_cars
SELECT final_qc_status,
       count(unit_id) AS n_units,
       100 * count(unit_id) / (SELECT nullif(count(*), 0) FROM finished_cars) AS pct_units
FROM (VALUES ('Pass'), ('Rework'), ('Fail')) AS statuses(final_qc_status)
LEFT JOIN finished_cars USING (final_qc_status)
GROUP BY final_qc_status
