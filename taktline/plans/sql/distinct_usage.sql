SELECT DISTINCT *, (total_cost * 100)::BIGINT AS cents FROM fact_material_usage
