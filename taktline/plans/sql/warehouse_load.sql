-- uses: table_row_counts, stored_rows, row_constraint_offenders, calendar
WITH broken AS (
    SELECT table_name || ' ' || key_value FROM row_constraint_offenders
), trims AS (
    SELECT * FROM dim_model_trim
    WHERE 'dim_model_trim ' || trim_id NOT IN (FROM broken)
    QUALIFY trim_id = min(trim_id) OVER (PARTITION BY model_id, trim_name)
), suppliers AS (
    SELECT supplier_id FROM dim_supplier
    WHERE 'dim_supplier ' || supplier_id NOT IN (FROM broken)
    QUALIFY supplier_id = min(supplier_id) OVER (PARTITION BY supplier_name)
), parts AS (
    SELECT part_id FROM dim_part
    WHERE 'dim_part ' || part_id NOT IN (FROM broken) AND primary_supplier_id IN (FROM suppliers)
), stations AS (
    SELECT station_id FROM dim_workstation
    WHERE 'dim_workstation ' || station_id NOT IN (FROM broken)
    QUALIFY station_id = min(station_id) OVER (PARTITION BY station_name)
        AND station_id = min(station_id) OVER (PARTITION BY station_sequence_order)
), workers AS (
    SELECT worker_id FROM dim_worker
    WHERE 'dim_worker ' || worker_id NOT IN (FROM broken) AND default_station_id IN (FROM stations)
), bom AS (
    SELECT DISTINCT trim_id, part_id FROM bridge_model_trim_bom
    WHERE 'bridge_model_trim_bom ' || bom_id NOT IN (FROM broken) AND part_id IN (FROM parts)
      AND model_id IN (SELECT model_id FROM trims) AND trim_id IN (SELECT trim_id FROM trims)
), placed AS (
    SELECT DISTINCT order_id FROM fact_production_order
    WHERE 'fact_production_order ' || order_id NOT IN (FROM broken)
      AND model_id IN (SELECT model_id FROM trims) AND trim_id IN (SELECT trim_id FROM trims)
      AND order_date_id IN (SELECT date_id FROM calendar)
), cars AS (
    SELECT DISTINCT unit_id FROM fact_production_unit
    WHERE 'fact_production_unit ' || unit_id NOT IN (FROM broken) AND order_id IN (FROM placed)
      AND model_id IN (SELECT model_id FROM trims) AND trim_id IN (SELECT trim_id FROM trims)
      AND production_start_date_id IN (SELECT date_id FROM calendar)
), operations AS (
    SELECT DISTINCT operation_id FROM fact_station_operation
    WHERE 'fact_station_operation ' || operation_id NOT IN (FROM broken) AND unit_id IN (FROM cars)
      AND station_id IN (FROM stations) AND worker_id IN (FROM workers)
      AND date_id IN (SELECT date_id FROM calendar)
), defects AS (
    SELECT DISTINCT defect_id FROM fact_defect
    WHERE 'fact_defect ' || defect_id NOT IN (FROM broken) AND operation_id IN (FROM operations)
      AND unit_id IN (FROM cars) AND (part_id IS NULL OR part_id IN (FROM parts))
      AND station_id IN (FROM stations) AND detected_date_id IN (SELECT date_id FROM calendar)
), fitted AS (
    SELECT DISTINCT usage_id FROM fact_material_usage
    WHERE 'fact_material_usage ' || usage_id NOT IN (FROM broken) AND unit_id IN (FROM cars)
      AND part_id IN (FROM parts) AND supplier_id IN (FROM suppliers)
), loaded AS (
    SELECT 'dim_model_trim' AS table_name, count(*) AS n_loaded FROM trims
    UNION ALL SELECT 'dim_supplier', count(*) FROM suppliers
    UNION ALL SELECT 'dim_part', count(*) FROM parts
    UNION ALL SELECT 'dim_workstation', count(*) FROM stations
    UNION ALL SELECT 'dim_worker', count(*) FROM workers
    UNION ALL SELECT 'bridge_model_trim_bom', count(*) FROM bom
    UNION ALL SELECT 'fact_production_order', count(*) FROM placed
    UNION ALL SELECT 'fact_production_unit', count(*) FROM cars
    UNION ALL SELECT 'fact_station_operation', count(*) FROM operations
    UNION ALL SELECT 'fact_defect', count(*) FROM defects
    UNION ALL SELECT 'fact_material_usage', count(*) FROM fitted
)
SELECT table_name, n_rows,
       n_rows - coalesce(n_distinct, 0) AS n_repeated,
       coalesce(n_distinct, 0) - n_loaded AS n_rejected,
       n_loaded
FROM table_row_counts
JOIN loaded USING (table_name)
LEFT JOIN (SELECT table_name, count(DISTINCT entries) AS n_distinct FROM stored_rows GROUP BY ALL)
    USING (table_name)
