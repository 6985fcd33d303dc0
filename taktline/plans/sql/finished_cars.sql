-- uses: finalized_units, calendar
SELECT u.*, model_name, segment, engine_type, trim_name, year, quarter, month, month_name
FROM finalized_units u JOIN dim_model_trim USING (trim_id) JOIN calendar ON full_date = start_date
WHERE is_final
