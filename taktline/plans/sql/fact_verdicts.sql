-- uses: distinct_orders, distinct_units, distinct_operations, distinct_defects, distinct_usage
-- Whether each row meets each consistency rule; null where a compared value is missing.
SELECT 'unit_model' AS rule_name, 'fact_production_unit' AS table_name, unit_id AS key_value,
       u.model_id = t.model_id AS holds
FROM distinct_units u JOIN dim_model_trim t USING (trim_id)
UNION ALL
SELECT 'unit_as_ordered', 'fact_production_unit', unit_id,
       (u.model_id = o.model_id)::INT + (u.trim_id = o.trim_id)::INT
       + (u.color_name = o.color_name)::INT + (u.upholstery_color = o.upholstery_color)::INT
       + (u.upholstery_material = o.upholstery_material)::INT = 5
FROM distinct_units u JOIN distinct_orders o USING (order_id)
UNION ALL
SELECT 'unit_date', 'fact_production_unit', unit_id, production_start_date_id >= order_date_id
FROM distinct_units JOIN distinct_orders USING (order_id)
UNION ALL
SELECT 'operation_date', 'fact_station_operation', operation_id::TEXT,
       date_id >= production_start_date_id
FROM distinct_operations JOIN distinct_units USING (unit_id)
UNION ALL
SELECT 'stop_reason', 'fact_station_operation', operation_id::TEXT,
       (downtime_reason IS NOT NULL) = (downtime_minutes > 0)
FROM distinct_operations
UNION ALL
SELECT 'defect_unit', 'fact_defect', defect_id::TEXT, d.unit_id = o.unit_id
FROM distinct_defects d JOIN distinct_operations o USING (operation_id)
UNION ALL
SELECT 'defect_date', 'fact_defect', defect_id::TEXT, detected_date_id >= date_id
FROM distinct_defects JOIN distinct_operations USING (operation_id)
UNION ALL
SELECT 'defect_part', 'fact_defect', defect_id::TEXT,
       EXISTS (FROM distinct_usage m WHERE m.unit_id = d.unit_id AND m.part_id = d.part_id)
FROM distinct_defects d
WHERE unit_id IS NOT NULL AND part_id IS NOT NULL
UNION ALL
SELECT 'usage_total', 'fact_material_usage', usage_id::TEXT,
       total_cost::DECIMAL(18, 2) = quantity_used * unit_cost_at_time::DECIMAL(24, 2)
FROM distinct_usage
