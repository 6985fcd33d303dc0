-- uses: finished_cars
SELECT unit_id, model_name, segment, engine_type, trim_name,
       color_name, color_type, upholstery_material, upholstery_color, shift_name,
       start_date AS production_start_date,
       year AS start_year, quarter AS start_quarter,
       month AS start_month, month_name AS start_month_name,
       end_date AS production_end_date,
       total_actual_labor_hours, total_actual_cycle_time_minutes, total_material_cost,
       total_labor_cost, total_rework_cost, total_cost, final_qc_status
FROM finished_cars
