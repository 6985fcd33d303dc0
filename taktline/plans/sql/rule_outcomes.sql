-- uses: stored_values
-- Whether each stored value breaks each rule that applies to its column.
SELECT *, 'not_null' AS rule_name, value IS NULL AS is_broken
FROM stored_values
WHERE column_name <> 'downtime_reason' AND (table_name, column_name) <> ('fact_defect', 'part_id')
UNION ALL
SELECT *, 'positive', value::DOUBLE <= 0
FROM stored_values
WHERE column_name IN ('base_price', 'standard_labor_hours', 'standard_cycle_time_minutes',
                      'avg_lead_time_days', 'unit_cost', 'hourly_wage', 'quantity_required',
                      'planned_quantity', 'quantity_used', 'unit_cost_at_time', 'total_cost')
UNION ALL
SELECT *, 'non_negative', value::DOUBLE < 0
FROM stored_values
WHERE column_name IN ('actual_cycle_time_minutes', 'downtime_minutes', 'rework_cost',
                      'rework_time_minutes')
UNION ALL
SELECT v.*, 'range', value::DOUBLE NOT BETWEEN low AND high
FROM stored_values v
JOIN (VALUES ('reliability_score', 0, 100), ('complexity_score', 1, 10))
    AS ranges(column_name, low, high) USING (column_name)
UNION ALL
SELECT v.*, 'allowed', NOT list_contains(choices, value)
FROM stored_values v
JOIN (VALUES ('skill_level', ['Junior', 'Mid', 'Senior']),
             ('shift_name', ['Morning', 'Evening', 'Night']),
             ('color_type', ['Solid', 'Metallic', 'Pearl']),
             ('priority_level', ['Low', 'Medium', 'High']),
             ('downtime_reason', ['Machine Failure', 'Material Shortage', 'Changeover']),
             ('defect_type', ['dimensional', 'cosmetic', 'assembly', 'electrical', 'functional']),
             ('severity', ['minor', 'major', 'critical']),
             ('resolution', ['rework', 'scrap', 'accepted_with_deviation']))
    AS allowed(column_name, choices) USING (column_name)
