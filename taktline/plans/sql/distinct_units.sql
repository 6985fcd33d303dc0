SELECT DISTINCT * FROM fact_production_unit
