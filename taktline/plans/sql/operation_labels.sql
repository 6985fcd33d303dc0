SELECT DISTINCT operation_id,
       (EXISTS (SELECT 1 FROM fact_defect d WHERE d.operation_id = o.operation_id))::INT
           AS defect_occurred
FROM fact_station_operation o
