-- uses: distinct_units, calendar
SELECT row_number() OVER (ORDER BY unit_id, bom_id) AS usage_id,
       unit_id, bom_id, part_id,
       primary_supplier_id AS supplier_id,
       quantity_required AS quantity_used,
       cents / 100 AS unit_cost_at_time,
       cents * quantity_required / 100 AS total_cost
FROM (SELECT *,
             round_even((unit_cost * 100)::BIGINT
                        * (365000 + 45 * (full_date - DATE '2024-07-31')) / 365000, 0) AS cents
      FROM distinct_units
      LEFT JOIN bridge_model_trim_bom USING (model_id, trim_id)
      LEFT JOIN dim_part USING (part_id)
      LEFT JOIN calendar ON date_id = production_start_date_id)
