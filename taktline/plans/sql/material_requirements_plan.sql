-- uses: distinct_orders, calendar, part_prices
SELECT part_id, date_trunc('week', c.full_date)::DATE AS week_start,
       primary_supplier_id AS supplier_id,
       count(DISTINCT order_id) AS n_orders,
       sum(planned_quantity::BIGINT * quantity_required)::BIGINT AS required_quantity,
       sum(price * planned_quantity * quantity_required) / 100 AS planned_spend,
       min(c.full_date - avg_lead_time_days) AS purchase_by_date
FROM distinct_orders
JOIN calendar c ON date_id = order_date_id
JOIN bridge_model_trim_bom USING (model_id, trim_id)
LEFT JOIN part_prices USING (part_id, date_id)
LEFT JOIN dim_part USING (part_id)
LEFT JOIN dim_supplier s ON s.supplier_id = primary_supplier_id
WHERE planned_quantity > 0 AND quantity_required > 0
GROUP BY 1, 2, 3
