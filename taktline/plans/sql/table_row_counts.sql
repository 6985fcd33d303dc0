SELECT 'dim_model_trim' AS table_name, count(*) AS n_rows FROM dim_model_trim
UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
UNION ALL SELECT 'dim_part', count(*) FROM dim_part
UNION ALL SELECT 'dim_workstation', count(*) FROM dim_workstation
UNION ALL SELECT 'dim_worker', count(*) FROM dim_worker
UNION ALL SELECT 'bridge_model_trim_bom', count(*) FROM bridge_model_trim_bom
UNION ALL SELECT 'fact_production_order', count(*) FROM fact_production_order
UNION ALL SELECT 'fact_production_unit', count(*) FROM fact_production_unit
UNION ALL SELECT 'fact_station_operation', count(*) FROM fact_station_operation
UNION ALL SELECT 'fact_defect', count(*) FROM fact_defect
UNION ALL SELECT 'fact_material_usage', count(*) FROM fact_material_usage
