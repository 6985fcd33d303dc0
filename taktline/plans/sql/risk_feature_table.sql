-- uses: operation_context, operation_labels
SELECT operation_id, station_type, skill_level, shift_name, part_category,
       if(downtime_minutes > 0, 1, 0) AS downtime_occurred,
       if(part_category IS NULL, 0, 1) AS is_part_tied,
       coalesce(reliability_score, 100) AS reliability_score,
       coalesce(part_complexity_score, 0) AS part_complexity_score,
       defect_occurred
FROM operation_context JOIN operation_labels USING (operation_id)
