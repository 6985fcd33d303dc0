-- uses: finalized_units
SELECT unit_id, strftime(end_date, '%Y%m%d')::INT AS production_end_date_id,
       total_actual_labor_hours, total_actual_cycle_time_minutes, total_material_cost,
       total_labor_cost, total_rework_cost, total_cost, final_qc_status, is_final
FROM finalized_units
