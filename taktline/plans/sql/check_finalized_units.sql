-- uses: unit_finalize
SELECT unit_id, cell.name AS column_name,
       if(cell.value IS NULL, 'not_null', 'non_negative') AS rule_name,
       cell.value AS bad_value, is_final
FROM (SELECT unit_id, is_final,
             unnest([{'name': 'production_end_date_id', 'value': production_end_date_id::DOUBLE},
                     {'name': 'total_actual_labor_hours', 'value': total_actual_labor_hours},
                     {'name': 'total_actual_cycle_time_minutes',
                      'value': total_actual_cycle_time_minutes},
                     {'name': 'total_material_cost', 'value': total_material_cost},
                     {'name': 'total_labor_cost', 'value': total_labor_cost},
                     {'name': 'total_rework_cost', 'value': total_rework_cost},
                     {'name': 'total_cost', 'value': total_cost}]) AS cell
      FROM unit_finalize)
WHERE cell.value IS NULL OR cell.value < 0
