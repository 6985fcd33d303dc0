-- uses: demand_plan
SELECT row_number() OVER (ORDER BY order_date_id, already) AS plan_order_id,
       order_date_id,
       (already // 4 + 1)::INT AS lot_no,
       daily_target,
       least(4, daily_target - already)::INT AS planned_quantity
FROM (SELECT *, unnest(range(0, daily_target, 4)) AS already FROM demand_plan)
