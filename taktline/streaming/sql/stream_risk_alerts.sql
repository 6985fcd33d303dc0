-- uses: distinct_operations, defect_risk_score
SELECT operation_id, unit_id, station_id, date_id, round(risk_score, 12) AS risk_score
FROM distinct_operations JOIN defect_risk_score USING (operation_id)
WHERE round(risk_score, 12) >= 0.015
