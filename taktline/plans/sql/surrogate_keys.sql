-- uses: distinct_operations
SELECT operation_id, unit_id, station_sequence_order,
       row_number() OVER (
           ORDER BY unit_id NULLS LAST, station_sequence_order NULLS LAST, operation_id
       ) AS operation_key
FROM distinct_operations LEFT JOIN dim_workstation USING (station_id)
