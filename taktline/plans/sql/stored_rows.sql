-- Every stored row of every table as one JSON object, whose first entry is its key.
SELECT 'dim_model_trim' AS table_name, to_json(t) AS entries FROM dim_model_trim t
UNION ALL SELECT 'dim_supplier', to_json(t) FROM dim_supplier t
UNION ALL SELECT 'dim_part', to_json(t) FROM dim_part t
UNION ALL SELECT 'dim_workstation', to_json(t) FROM dim_workstation t
UNION ALL SELECT 'dim_worker', to_json(t) FROM dim_worker t
UNION ALL SELECT 'bridge_model_trim_bom', to_json(t) FROM bridge_model_trim_bom t
UNION ALL SELECT 'fact_production_order', to_json(t) FROM fact_production_order t
UNION ALL SELECT 'fact_production_unit', to_json(t) FROM fact_production_unit t
UNION ALL SELECT 'fact_station_operation', to_json(t) FROM fact_station_operation t
UNION ALL SELECT 'fact_defect', to_json(t) FROM fact_defect t
UNION ALL SELECT 'fact_material_usage', to_json(t) FROM fact_material_usage t
