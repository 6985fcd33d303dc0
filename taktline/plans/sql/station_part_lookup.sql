SELECT model_id, trim_id, part_category, part_id,
       complexity_score AS part_complexity_score, primary_supplier_id
FROM bridge_model_trim_bom JOIN dim_part USING (part_id)
WHERE part_category IN ('Chassis', 'Interior', 'Electrical', 'Exterior', 'Powertrain', 'Safety')
QUALIFY row_number() OVER (
    PARTITION BY model_id, trim_id, part_category ORDER BY unit_cost DESC, bom_id) = 1
