-- uses: distinct_defects, calendar
SELECT defect_id, detected_date_id, full_date AS detected_date, year, month, month_name,
       part_name, part_category, supplier_name, reliability_score, station_name, station_type,
       defect_type, severity, resolution, rework_cost, rework_time_minutes
FROM distinct_defects
JOIN dim_workstation USING (station_id)
JOIN calendar ON date_id = detected_date_id
LEFT JOIN dim_part USING (part_id)
LEFT JOIN dim_supplier ON supplier_id = primary_supplier_id
